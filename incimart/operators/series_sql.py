"""Reference SQL (DuckDB dialect) for near repeats, unusual days and monthly forecasts, over the dataset's tables."""

from __future__ import annotations

from incimart.plans.cleaning_sql import CLEANING_CTES, INCIDENT_COLUMNS_SQL, TYPED_CTE

_DECIMAL = r"'^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *$'"


def _exact(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_DECIMAL}) THEN CAST(trim({c}) AS DECIMAL(38, 20)) END"


# Every pair of near incidents is listed here, so this is for small tables only.
NEAR_REPEAT_PAIRS_SQL = f"""WITH {TYPED_CTE},
different AS (SELECT DISTINCT {INCIDENT_COLUMNS_SQL.removeprefix('orden, ')} FROM typed WHERE fecha IS NOT NULL),
incidents AS (
  SELECT row_number() OVER () AS id, tipo, datediff('day', DATE '1970-01-01', fecha) AS day,
         CAST(floor({_exact('latitud')} * 1000) AS BIGINT) AS y, CAST(floor({_exact('longitud')} * 1000) AS BIGINT) AS x
  FROM different WHERE {_exact('latitud')} <> 0 AND {_exact('longitud')} <> 0),
steps AS (SELECT a.i AS dx, b.i AS dy FROM range(-1, 2) a(i), range(-1, 2) b(i)),
moved AS (SELECT id, tipo, day, x + dx AS x, y + dy AS y FROM incidents, steps),
near AS (
  SELECT a.tipo, abs(a.day - b.day) AS dias, count(*) AS n
  FROM moved a JOIN incidents b ON a.tipo IS NOT DISTINCT FROM b.tipo AND a.x = b.x AND a.y = b.y AND a.id < b.id
  GROUP BY ALL),
daily AS (SELECT tipo, day, count(*) AS n FROM incidents GROUP BY ALL),
apart AS (
  SELECT a.tipo, b.day - a.day AS dias, sum(CASE WHEN a.day = b.day THEN a.n * (a.n - 1) / 2 ELSE a.n * b.n END) AS n
  FROM daily a JOIN daily b ON a.tipo IS NOT DISTINCT FROM b.tipo AND b.day BETWEEN a.day AND a.day + 14 GROUP BY ALL),
types AS (SELECT tipo, count(*) AS n FROM incidents GROUP BY tipo HAVING count(*) > 1)
SELECT t.tipo, CAST(d.i AS INTEGER) AS dias,
       coalesce((SELECT n FROM near WHERE near.tipo IS NOT DISTINCT FROM t.tipo AND near.dias = d.i), 0) AS near_pairs,
       coalesce((SELECT sum(n) FROM near WHERE near.tipo IS NOT DISTINCT FROM t.tipo), 0)
       * coalesce((SELECT n FROM apart WHERE apart.tipo IS NOT DISTINCT FROM t.tipo AND apart.dias = d.i), 0)
       / (t.n * (t.n - 1) / 2) AS expected
FROM types t, range(0, 15) d(i)"""

# The links of each incident are followed one by one, so this is for small tables only.
INCIDENT_SERIES_SQL = f"""WITH RECURSIVE {TYPED_CTE},
different AS (SELECT min(orden) AS orden, {INCIDENT_COLUMNS_SQL.removeprefix('orden, ')} FROM typed WHERE fecha IS NOT NULL GROUP BY ALL),
incidents AS (
  SELECT orden, tipo, subtipo, uso_arma, uso_moto, fecha,
         CAST(floor({_exact('latitud')} * 1000) AS BIGINT) AS y, CAST(floor({_exact('longitud')} * 1000) AS BIGINT) AS x
  FROM different WHERE {_exact('latitud')} <> 0 AND {_exact('longitud')} <> 0),
links AS (
  SELECT a.orden AS a, b.orden AS b FROM incidents a JOIN incidents b
  ON a.tipo IS NOT DISTINCT FROM b.tipo AND a.subtipo IS NOT DISTINCT FROM b.subtipo AND a.uso_arma IS NOT DISTINCT FROM b.uso_arma
  AND a.uso_moto IS NOT DISTINCT FROM b.uso_moto AND abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.fecha - b.fecha) <= 2 AND a.orden <> b.orden),
reached(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
named AS (SELECT a AS orden, min(b) AS serie FROM reached GROUP BY a)
SELECT serie, tipo, subtipo, uso_arma, uso_moto, count(*) AS incidents, min(fecha) AS desde, max(fecha) AS hasta, count(DISTINCT (x, y)) AS cells
FROM named JOIN incidents USING (orden) GROUP BY ALL"""

_IN_DISTRICTS = """known AS (
  SELECT z.comuna, c.fecha, c.cantidad FROM clean c JOIN (SELECT DISTINCT comuna FROM comuna_zone) z ON CAST(z.comuna AS VARCHAR) = c.comuna
  WHERE c.fecha IS NOT NULL)"""

UNUSUAL_DAYS_SQL = f"""WITH {CLEANING_CTES},
{_IN_DISTRICTS},
days AS (SELECT CAST(unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY)) AS DATE) AS fecha FROM known),
series AS (
  SELECT z.comuna, d.fecha, count(k.fecha) AS incidents
  FROM (SELECT DISTINCT comuna FROM comuna_zone) z CROSS JOIN days d LEFT JOIN known k ON k.comuna = z.comuna AND k.fecha = d.fecha
  GROUP BY z.comuna, d.fecha),
scored AS (
  SELECT s.comuna, s.fecha, any_value(s.incidents) AS incidents, avg(e.incidents) AS expected, stddev_samp(e.incidents) AS deviation
  FROM series s, range(1, 27) w(i) JOIN series e ON e.comuna = s.comuna AND e.fecha = s.fecha - CAST(7 * w.i AS INTEGER)
  GROUP BY s.comuna, s.fecha HAVING count(*) = 26)
SELECT comuna, fecha, incidents, expected, deviation, (incidents - expected) / deviation AS score,
       fecha IN (SELECT fecha FROM holiday) AS feriado
FROM scored WHERE deviation > 0 AND (incidents - expected) / deviation >= 3 - 0.000000001"""

FORECAST_MONTHS_SQL = f"""WITH {CLEANING_CTES},
{_IN_DISTRICTS},
bounds AS (SELECT date_trunc('month', min(fecha)) AS low, date_trunc('month', max(fecha)) AS high FROM clean),
months AS (SELECT CAST(unnest(generate_series(low, high + INTERVAL 12 MONTH, INTERVAL 1 MONTH)) AS DATE) AS m FROM bounds),
series AS (
  SELECT z.comuna, m, row_number() OVER (PARTITION BY z.comuna ORDER BY m) AS t, m > (SELECT high FROM bounds) AS ahead,
         coalesce((SELECT sum(cantidad) FROM known k WHERE k.comuna = z.comuna AND date_trunc('month', k.fecha) = m), 0) AS y
  FROM (SELECT DISTINCT comuna FROM comuna_zone) z, months),
fitted AS (SELECT *, t - avg(t) OVER same AS dt, y - avg(y) OVER same AS dy FROM series WHERE NOT ahead AND year(m) <> 2020
           WINDOW same AS (PARTITION BY comuna, month(m))),
slopes AS (SELECT comuna, sum(dt * dy) / nullif(sum(dt * dt), 0) AS slope FROM fitted GROUP BY comuna),
levels AS (SELECT comuna, month(m) AS month, avg(y) AS y, avg(t) AS t FROM fitted GROUP BY ALL)
SELECT s.comuna, s.m AS mes_inicio, l.y + slope * (s.t - l.t) AS prediccion, CAST(p.y AS BIGINT) AS previous_year
FROM series s JOIN slopes USING (comuna) LEFT JOIN levels l ON l.comuna = s.comuna AND l.month = month(s.m)
LEFT JOIN series p ON p.comuna = s.comuna AND p.t = s.t - 12
WHERE s.ahead"""
