"""Build the project-wide hourly load table from all of the project's datasets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from loadcube.functions import clock, units
from loadcube.functions.numeric import or_zero
from loadcube.model import Source
from loadcube.operators.frames import (
    expand_over,
    scale,
    repartition_for_explode,
    sum_by,
    union_all,
    union_labelled,
)
from loadcube.operators.layout import pivot_dimension
from loadcube.operators.mapping import (
    apply_mapping_chain,
    map_disaggregate,
    reachable_pairs,
)
from loadcube.operators.records import attach_attributes, record_ids
from loadcube.operators.time_alignment import floor_to_hour, build_time_grid
from loadcube.plans.harmonize import harmonize
from loadcube.project import datasets, expectations, sources
from loadcube.project.datasets import PROJECT_WEEK, PROJECT_YEAR, PROJECT_ZONE
from loadcube.project.tables import ProjectTables
from loadcube.sources.datasets import stack_dataset
from loadcube.sources.writers import write_parquet
from loadcube.timeaxis import HOURS_PER_WEEK, IntervalLabel, OutOfRangePolicy, TimeGrid
from loadcube.workspace import run_concurrently, resolve_output_folder, stage

DEMAND_COLUMNS = ("buildings_kwh", "homes_kwh", "charging_kwh", "benchmark_kwh")
LOAD_COLUMNS = (*DEMAND_COLUMNS, "solar_kwh", "other_fuels_kwh")
DATED_LOAD_COLUMNS = ("charging_kwh", "solar_kwh", "other_fuels_kwh")
SERIES_KEYS = ["geography", "model_year"]
FUEL_GROUP_KEYS = [*SERIES_KEYS, "metric", "ts"]


def build_whole_project(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    grid: TimeGrid = PROJECT_YEAR,
) -> DataFrame:
    """Write hourly load for the project year by county, model year and scenario.

    Each electricity component has a kWh column, filled with 0 where data is missing:

    * buildings: modelled load, scaled to each year by the project's multipliers.
    * homes: modelled load per scenario, projected at the benchmark's growth rates.
    * charging: each month's representative week, interpreted in the county's local time.
    * benchmark: annual unmodelled commercial end uses, disaggregated by the building load shape.
    * solar: profiles times installed capacity, wrapped from their UTC year.

    Buildings and homes are modelled for one week, which repeats by weekday and hour. Timestamps
    are truncated to the hour. `grid` can restrict the output to a range of hours within the year.

    Only home load varies by scenario. `net_kwh` is the sum of the first four components minus
    solar, and `other_fuels_kwh` is the modelled use of non-electric fuels such as gas.
    `undeclared_gaps` counts a county's building series that are absent but not declared missing;
    a nonzero count means its load is understated.
    """
    valid_hour_starts = range(
        PROJECT_YEAR.first_micros,
        PROJECT_YEAR.last_micros + 1,
        PROJECT_YEAR.step_micros,
    )
    is_within_year = (
        grid.first_micros in valid_hour_starts and grid.last_micros in valid_hour_starts
    )
    if not is_within_year or (grid.step, grid.label) != (
        PROJECT_YEAR.step,
        IntervalLabel.BEGINNING,
    ):
        raise ValueError(
            "the grid must be a range of hour starts within the project's year"
        )

    tables = ProjectTables(spark, data_dir)
    years = tables.model_years()
    builders = {
        "buildings_kwh": _harmonize_buildings,
        "homes_kwh": partial(_projected_homes, years=years),
        "charging_kwh": _harmonize_charging,
        "benchmark_kwh": partial(_unmodelled_electricity, years=years),
        "solar_kwh": _harmonize_solar,
    }

    def stage_component(builder: Callable[[ProjectTables], DataFrame]) -> DataFrame:
        return stage(
            builder(tables).filter(col("model_year").isin([f"{y:04}" for y in years]))
        )

    tasks = {
        name: partial(stage_component, builder) for name, builder in builders.items()
    }
    components = run_concurrently(
        spark, {**tasks, "gaps": lambda: stage(_count_undeclared_gaps(tables))}
    )
    load_df = _join_load_components(
        components, record_ids(tables.records("scenario"), "scenario"), grid
    )
    path = f"{resolve_output_folder(spark, output_dir)}/project_load.parquet"
    return write_parquet(load_df, path, overwrite)


def _hour_of_week() -> Column:
    return clock.hour_of_week("ts", PROJECT_ZONE).alias("hour")


def _pivot_loads(
    df: DataFrame, extra_keys: Sequence[str], load_columns: Sequence[str]
) -> DataFrame:
    load_label = when(col("metric") == "electricity", col("load")).otherwise(
        "other_fuels_kwh"
    )
    labelled_df = df.withColumns({"load": load_label, "hour": _hour_of_week()})
    return pivot_dimension(
        labelled_df, [*SERIES_KEYS, "hour", *extra_keys], "load", load_columns
    )


def _join_load_components(
    components: dict[str, DataFrame], scenarios_df: DataFrame, grid: TimeGrid
) -> DataFrame:
    """Join the components on hour of week, and explode to the full grid after all shuffles."""

    def union_components(*names: str) -> DataFrame:
        return union_labelled({name: components[name] for name in names}, "load")

    shared_df = expand_over(
        union_components("buildings_kwh", "benchmark_kwh"), scenarios_df
    )
    weekly_df = _pivot_loads(
        union_all([shared_df, union_components("homes_kwh")]),
        ["scenario"],
        LOAD_COLUMNS,
    )
    hourly_df = repartition_for_explode(
        union_components("charging_kwh", "solar_kwh"), SERIES_KEYS
    )
    map_entry = struct(unix_micros("ts"), struct(*DATED_LOAD_COLUMNS))
    grouped_by_hour = _pivot_loads(hourly_df, ["ts"], DATED_LOAD_COLUMNS).groupBy(
        *SERIES_KEYS, "hour"
    )
    dated_loads_df = grouped_by_hour.agg(
        map_from_entries(collect_list(map_entry)).alias("dated")
    )

    series_keys_df = (
        union_components(*DEMAND_COLUMNS, "solar_kwh").select(*SERIES_KEYS).distinct()
    )
    series_df = expand_over(
        repartition_for_explode(
            series_keys_df.join(components["gaps"], "geography", "left")
        ),
        scenarios_df,
    )
    first_week_slots = explode(
        sequence(lit(0), lit(min(grid.size, HOURS_PER_WEEK) - 1))
    )
    ts = clock.slot_timestamp(col("slot"), grid)
    first_week_df = (
        series_df.withColumn("slot", first_week_slots)
        .withColumn("ts", ts)
        .select("*", _hour_of_week())
    )
    with_weekly_df = first_week_df.join(
        weekly_df.hint("merge"), [*SERIES_KEYS, "hour", "scenario"], "left"
    )
    joined_df = repartition_for_explode(with_weekly_df, [*SERIES_KEYS, "hour"]).join(
        dated_loads_df.hint("merge"), [*SERIES_KEYS, "hour"], "left"
    )

    recurring_slots = explode(sequence("slot", lit(grid.size - 1), lit(HOURS_PER_WEEK)))
    exploded_df = joined_df.withColumn("slot", recurring_slots).withColumn("ts", ts)
    loads_df = exploded_df.withColumn("now", try_element_at("dated", unix_micros("ts")))
    load_exprs = {name: or_zero(name) for name in LOAD_COLUMNS}
    load_exprs |= {
        name: load_exprs[name] + or_zero(f"now.{name}") for name in DATED_LOAD_COLUMNS
    }
    return loads_df.select(
        col("geography").alias("county"),
        "model_year",
        "scenario",
        "ts",
        *[expr.alias(name) for name, expr in load_exprs.items()],
        (
            sum(load_exprs[name] for name in DEMAND_COLUMNS) - load_exprs["solar_kwh"]
        ).alias("net_kwh"),
        zeroifnull("count").alias("undeclared_gaps"),
    )


def _harmonize_buildings(tables: ProjectTables) -> DataFrame:
    source = sources.map_to_fuels(tables, sources.buildings(tables), "building_metric")
    return harmonize(source, PROJECT_WEEK, FUEL_GROUP_KEYS)


def _harmonize_charging(tables: ProjectTables) -> DataFrame:
    source = sources.map_to_fuels(tables, sources.charging(tables), "ev_metric")
    return harmonize(source, PROJECT_YEAR, FUEL_GROUP_KEYS)


def _harmonize_solar(tables: ProjectTables) -> DataFrame:
    dataset = datasets.solar_output(tables)
    source = sources.solar(
        tables,
        replace(dataset, data=floor_to_hour(dataset.data)),
        OutOfRangePolicy.WRAP,
    )
    solar_df = harmonize(source, PROJECT_YEAR, [*SERIES_KEYS, "ts"])
    return solar_df.withColumn("metric", lit("electricity"))


def _projected_homes(tables: ProjectTables, years: Sequence[int]) -> DataFrame:
    group_keys = ["geography", "subsector", "metric", "scenario", "ts"]
    base_df = harmonize(sources.homes(tables), PROJECT_WEEK, group_keys)
    projected_df = sources.project_home_load(tables, base_df, years)
    by_fuel_df = apply_mapping_chain(
        projected_df, "metric", [sources.end_use_to_fuel(tables)]
    )
    return sum_by(by_fuel_df, [*FUEL_GROUP_KEYS, "scenario"])


def _unmodelled_electricity(tables: ProjectTables, years: Sequence[int]) -> DataFrame:
    """Return one week of benchmark commercial electricity for unmodelled building end uses.

    Each state's annual total is disaggregated to counties and hours in proportion to modelled
    building electricity, so that repeating the week over the year reproduces the total.
    """
    modelled_metrics_df = reachable_pairs(
        tables.chain("building_metric", "end_use", "outlook_metric")
    )
    commercial_df = stack_dataset(datasets.outlook_electricity(tables)).filter(
        (col("subsector") != "dwellings") & col("time_year").isin(*years)
    )
    unmodelled_df = commercial_df.join(
        modelled_metrics_df, col("metric") == col("to_id"), "anti"
    ).withColumns(
        {"state": col("geography"), "model_year": col("time_year").cast("string")}
    )
    state_totals_df = scale(
        sum_by(unmodelled_df, ["state", "model_year"]),
        units.factor("trillion_btu", "kWh"),
    )

    mappings = {"geography": tables.chain("tract", "county")}
    buildings = Source(
        datasets.building_electricity(tables), mappings, OutOfRangePolicy.WRAP
    )
    load_shapes_df = harmonize(buildings, PROJECT_WEEK, ["geography", "ts"]).select(
        "*", _hour_of_week()
    )
    hour_counts_df = (
        build_time_grid(load_shapes_df.sparkSession, [PROJECT_YEAR])
        .groupBy(_hour_of_week())
        .count()
    )
    weights_df = scale(
        load_shapes_df.join(hour_counts_df, "hour"), col("count")
    ).withColumnRenamed("value", "weight")
    weights_with_state_df = attach_attributes(
        weights_df, "geography", tables.records("county"), ["state"]
    )
    disaggregated_df = map_disaggregate(state_totals_df, "state", weights_with_state_df)
    single_week_df = scale(disaggregated_df, 1 / col("count")).withColumn(
        "metric", lit("electricity")
    )
    return single_week_df.select(*FUEL_GROUP_KEYS, "value")


def _count_undeclared_gaps(tables: ProjectTables) -> DataFrame:
    gaps_df = expectations.find_association_problems(tables).filter(
        col("problem") == "missing"
    )
    county_gaps_df = apply_mapping_chain(
        gaps_df, "geography", tables.chain("tract", "county"), values=()
    )
    return county_gaps_df.groupBy("geography").count()
