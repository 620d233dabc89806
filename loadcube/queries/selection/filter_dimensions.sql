SELECT * FROM home_loads
WHERE geography IN ('H03-902', 'H04-902', 'H05-902', 'H03-904')
    AND subsector IN ('bungalow', 'terrace', 'garden_flat')
    AND metric IN ('el_cool', 'el_heat', 'gas_heat')
    AND ts BETWEEN TIMESTAMPTZ '2012-10-30 00:00:00-05' AND TIMESTAMPTZ '2012-11-02 23:00:00-05'
