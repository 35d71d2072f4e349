"""SQL (DuckDB dialect) stating what the rate-file cleaning returns, for tests."""

# The calendar a load of fx_rates into an empty calendar gives.
RATES_TO_TIME_SQL = """
WITH parsed AS (
  SELECT line_no,
         regexp_replace(fecha, '^\\s+|\\s+$', '', 'g') AS f,
         regexp_replace(tipocambio_usd_crc, '^\\s+|\\s+$', '', 'g') AS r
  FROM fx_rates
), typed AS (
  SELECT line_no,
         CASE WHEN regexp_matches(f, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]+)?)?)?$')
              THEN try_cast(substr(f, 1, 10) AS DATE) END AS d,
         CASE WHEN regexp_matches(r, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
              THEN TRY_CAST(TRY_CAST(r AS DECIMAL(30,12)) AS DECIMAL(18,6)) END AS rate
  FROM parsed
), firsts AS (
  SELECT d, arg_min(rate, line_no) AS rate FROM typed WHERE d IS NOT NULL GROUP BY d
)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS idDate, d AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS TINYINT) AS month,
       CAST(day(d) AS TINYINT) AS day, CAST(quarter(d) AS TINYINT) AS quarter,
       monthname(d) AS month_name, rate AS tc_usd_crc
FROM firsts
"""
