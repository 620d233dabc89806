"""A copy of the project's tables with added edge cases that are rare in production data.

All added rows, including the deliberately corrupted text, are synthetic test data.
"""

from __future__ import annotations

from pathlib import Path

import duckdb

from loadcube.project.tables import SCHEMAS

EDGE_CASE_SQL = r"""
-- Instants off the hour and far outside the week, unlisted ids, and one row in many copies.
INSERT INTO home_loads
SELECT * REPLACE (ts + unnest([
    INTERVAL 30 MINUTE, INTERVAL 1 MICROSECOND, INTERVAL 504 HOUR, -INTERVAL 400001 HOUR]) AS ts)
FROM (SELECT * FROM home_loads ORDER BY ALL LIMIT 30);
INSERT INTO home_loads VALUES
    (7, 'H03-902', 'bungalow', 'retrofit', 'el_plug', '2012-10-30 05:00:00+00', 2.5),
    (7, 'H03-902', 'bungalow', 'as_built', 'el_pool', '2012-10-30 05:15:00+00', 1.5),
    (8, '', '', 'as_built', 'el_cool', '2012-10-30 05:00:00+00', 1.0),
    (9, 'H01-906', 'twin', 'as_built', 'el_heat', '2012-10-30 05:00:00+00', -3.0),
    (9, 'H01-906', 'twin', 'heat_pumps', 'el_heat', '2012-10-30 05:00:00+00', NULL),
    (9, 'H01-908', 'twin', 'as_built', 'el_heat', '2012-10-30 05:00:00+00', '0.0'::DOUBLE),
    (9, 'H01-908', 'twin', 'as_built', 'el_heat', '2012-10-30 05:00:00+00', '-0.0'::DOUBLE);
INSERT INTO home_loads
SELECT 7, 'H04-902', 'terrace', 'as_built', 'el_cool', '2012-11-04 06:00:00+00', 0.25
FROM range(20000);

-- Series that are all off the grid or all null, that cross the spring change, or are widely shared.
INSERT INTO load_series VALUES
    (1, '2012-10-30 05:30:00+00', 1.0, 2.0, 3.0),
    (2, '2012-10-30 05:00:00+00', NULL, NULL, NULL),
    (-5, '2012-03-11 08:00:00+00', 1.0, NULL, 0.0),
    (-5, '2012-03-11 09:00:00+00', 2.0, -7.0, 0.0),
    (-5, '2012-11-05 05:00:00+00', 4.0, NULL, 0.0),
    (-5, '2012-11-01 12:00:00.000123+00', 1e-9, 1e9, NULL);
INSERT INTO load_lookup SELECT -5, id, 'com', 'bld__Depot' FROM tracts;
INSERT INTO load_lookup VALUES
    (1, '000000001', 'com', 'bld__Clinic'),
    (2, '000000002', 'res', 'bld__WalkupFlats'),
    (1, e' a,"b"\n', '', ''),
    (NULL, NULL, 'com', NULL),
    (NULL, NULL, 'com', NULL);
INSERT INTO tracts VALUES
    ('000000001', e' two\r\nlines, "quoted" \\ ', '03904'),
    ('000000002', e'#one\rmore\n', '04904'),
    ('0, "3" ', 'Cafe' || chr(769), 'nowhere');

INSERT INTO load_uploads BY NAME
SELECT 'cells.csv' AS file_name, n AS line_no, TIMESTAMPTZ '2013-01-01 00:00:00+00' AS received_at,
    n AS id, '2012-11-01 10:00:00' AS ts_text, cell AS bld_fans
FROM unnest(['1e999', '.5', '5.', '.', e'\t1', e'1\n', '１', '  ', '-1E-3', '0x10', '1_0', '1f'])
    WITH ORDINALITY cells(cell, n);
INSERT INTO load_uploads BY NAME
SELECT 'times.csv' AS file_name, n AS line_no, TIMESTAMPTZ '2013-01-01 00:00:00+00' AS received_at,
    2 AS id, cell AS ts_text, 2012 AS year, 11 AS month, 1 AS day, 9 AS hour, '1' AS bld_fans
FROM unnest([
    '2012-11-01 10:00:00', '2012-11-01 10:00:00', e'2012-11-01 10:00:00\n', '2012-11-01T10:00:00',
    '2012-11-01 09:59:60', '2012-11-01 24:00:00', '2012-02-30 10:00:00', '2012-11-01 10:30:00', '',
    '2012-10-29 00:00:00', '2012-10-29 01:00:00', '2012-11-05 00:00:00', '2012-11-05 01:00:00',
    '1582-10-10 00:00:00']) WITH ORDINALITY cells(cell, n);
INSERT INTO load_uploads (file_name, line_no, received_at, id, year, month, day, hour) VALUES
    ('parts.csv', 1, '2013-01-01 00:00:00+00', 3, 2147483647, 1, 1, 1),
    ('parts.csv', 2, '2013-01-01 00:00:00+00', 3, 2012, 11, 1, -1),
    ('parts.csv', 3, '2013-01-01 00:00:00+00', 3, 2012, 13, 1, 1),
    ('parts.csv', 4, '2013-01-01 00:00:00+00', 3, 2012, 11, NULL, 1);

INSERT INTO declared_gaps VALUES
    (NULL, 'res', NULL, NULL), (NULL, NULL, 'bld__Depot', 'bld_heating'), ('', ' ', NULL, NULL);

INSERT INTO solar_profiles
SELECT * REPLACE (ts + unnest([INTERVAL 20 MINUTE, INTERVAL 8736 HOUR, -INTERVAL 7 HOUR]) AS ts)
FROM (SELECT * FROM solar_profiles ORDER BY ALL LIMIT 30);
INSERT INTO solar_profiles VALUES
    (1, '2012-10-30 18:00:00+00', NULL), (2, '2012-02-29 18:00:00+00', 0.5);
INSERT INTO solar_lookup
SELECT 2, '000000001', unnest(['1999', '２０３０', e'2030\n', ' 2040', '2028']), 'com', 't10_s', 3.0;
INSERT INTO solar_lookup VALUES
    (1, '000000002', '2040', 'res', 't10_s', NULL), (2, '000000002', '2050', 'res', 't10_s', -4.0);

INSERT INTO charging_weeks VALUES
    ('03902', 'Solo+Lean+Core+Hatch+R150', '2040', 13, 0, 1, 1.0, 1.0, 1.0),
    ('03902', 'Solo+Lean+Core+Hatch+R150', '2040', 11, 7, 1, 1.0, 1.0, 1.0),
    ('03902', 'Solo+Lean+Core+Hatch+R150', '2040', 11, 1, -1, 1.0, 1.0, 1.0),
    ('03904', 'Solo+Lean+Core+Hatch+R150', '2040', 11, 0, 0, NULL, NULL, NULL),
    ('04904', 'Solo+Lean+Core+Hatch+R150', '2040', 10, 0, 0, 1.0, -2.0, NULL),
    ('nowhere', '++ ++', '2035', 1, 0, 0, 1.0, 2.0, 3.0);

-- A zone on the half hour, one that is none, and a unit that cannot be converted.
UPDATE dimension_records SET time_zone = 'Asia/Kolkata' WHERE dimension = 'county' AND id = '04904';
UPDATE dimension_records SET time_zone = 'Mars/Olympus' WHERE dimension = 'county' AND id = '04902';
UPDATE dimension_records SET unit = 'therm' WHERE dimension = 'end_use' AND id = 'heat_gas';
UPDATE dimension_records SET in_ind = 'X' WHERE dimension = 'end_use' AND id = 'plugs';
UPDATE dimension_records SET state = NULL WHERE dimension = 'county' AND id = '05902';

-- Edges that repeat, merge, split, weigh nothing, loop, or differ from their mapping's type.
INSERT INTO mapping_edges
SELECT source || '_to_' || target, kind, source, target, from_id, to_id, fraction
FROM (VALUES
    ('building_metric', 'end_use', 'bld_fans', 'room_cooling', 0.5, NULL),
    ('building_year', 'model_year', '2012', '2040', 0.25, NULL),
    ('building_year', 'model_year', '2013', '2020', 2.0, 'one_to_one'),
    ('building_type', 'subsector', 'bld__Depot', 'grocer', 0.0, NULL),
    ('home_county', 'county', 'H03-902', '04904', 0.5, NULL),
    ('home_county', 'county', 'H03-902', '04904', 0.5, NULL),
    ('home_metric', 'end_use', 'el_cool', 'ev_slow', 2.0, NULL),
    ('county', 'state', '03902', 'KE', 0.25, 'many_to_one_assignment'),
    ('county', 'county', '03902', '03902', NULL, NULL),
    ('subsector', 'outlook_type', 'house', 'care', 3.0, NULL),
    ('solar_metric', 'capacity_base', 'installed', 'pv_profile', NULL, NULL),
    ('solar_year', 'model_year', '2050', '2050s', 0.5, NULL)
) extra(source, target, from_id, to_id, fraction, kind);
"""


def write_changed_tables(
    source_dir: str, target_dir: Path, sql: str = EDGE_CASE_SQL
) -> str:
    """Copy the project's tables from `source_dir`, applying `sql`, and return `target_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create(name)
        connection.execute(sql)
        for name in SCHEMAS:
            connection.table(name).write_parquet(str(target_dir / f"{name}.parquet"))
    return str(target_dir)
