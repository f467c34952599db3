"""Independent statements of what the queries return, written for DuckDB.

Each constant is one SELECT over the input tables registered as views under
their own names (case_feed, feed_fetches, population_stats, boundaries,
view_requests). They restate the rules in plain SQL, separately from the Spark
plans, and the test suite compares the two on the same tables. Shared steps
are CTE text composed below.
"""

from __future__ import annotations

from regiopanel.catalog import COMPARABLE_NAMES, INDICATOR_NAMES, PANEL_COLUMNS


def _r2(x: str) -> str:
    """Half-even rounding to two decimals of a double expression."""
    return f"(round_even(({x}) * 100.0, 0) / 100.0)"


def _tok(c: str) -> str:
    return f"CASE WHEN trim({c}) IN ('', 'NA', 'N/A') THEN NULL ELSE {c} END AS {c}"


def _count(c: str) -> str:
    return f"abs(TRY_CAST(regexp_replace({c}, '[^0-9]', '', 'g') AS BIGINT))"


_DATE = ("CASE WHEN regexp_full_match(date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') "
         "THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END")

# Stage 1: null tokens, all other text unchanged.
TOKENS_CTE = f"""tok AS (
  SELECT {_tok('prname')}, {_tok('pruid')}, {_tok('date')}, {_tok('numdeaths')}, {_tok('numtotal')},
         {_tok('numrecover')}, {_tok('numtested')}, {_tok('numtoday')}, fetch_id, note
  FROM case_feed)"""

# Stages 2-6: canonical names, digits only, 64-bit counts, absolute values, dates.
LINES_CTE = f"""lines AS (
  SELECT prname AS region, {_DATE} AS date,
         {_count('numdeaths')} AS total_deaths, {_count('numtotal')} AS total_cases,
         {_count('numrecover')} AS total_recovered, {_count('numtested')} AS total_tested,
         {_count('numtoday')} AS new_cases, fetch_id
  FROM tok)"""

LATEST_CTE = """ranked AS (
  SELECT l.*, c.fetched_at,
         row_number() OVER (PARTITION BY l.region, l.date ORDER BY c.fetched_at DESC, l.fetch_id DESC,
             l.total_cases DESC NULLS LAST, l.total_tested DESC NULLS LAST, l.total_deaths DESC NULLS LAST,
             l.total_recovered DESC NULLS LAST, l.new_cases DESC NULLS LAST) AS rn
  FROM lines l JOIN (SELECT fetch_id, fetched_at FROM feed_fetches WHERE status = 'complete') c
       ON l.fetch_id = c.fetch_id
  WHERE l.date IS NOT NULL),
latest AS (SELECT region, date, total_deaths, total_cases, total_recovered, total_tested, new_cases,
                  fetch_id, fetched_at FROM ranked WHERE rn = 1)"""

BASE_CTE = """base AS (
  SELECT * FROM latest
  WHERE NOT coalesce(starts_with(region, 'Repatriated'), false) AND date >= DATE '2020-03-21')"""

POPULATION_CTE = """pop AS (
  SELECT GEO AS region,
         CASE WHEN count(DISTINCT VALUE) = 1 THEN TRY_CAST(trunc(min(VALUE)) AS BIGINT) END AS population
  FROM population_stats WHERE REF_DATE = '2020-01' GROUP BY GEO)"""


def _rate(count: str, per: int) -> str:
    return _r2(f"CAST({count} AS DOUBLE) / CAST(nullif(population, 0) AS DOUBLE) * {per}.0")


PANEL_CTE = f"""derived AS (
  SELECT b.region, p.population, b.date, b.total_cases, b.total_deaths, b.total_tested, b.new_cases,
         b.total_cases - CASE WHEN b.date >= DATE '2020-04-18' THEN b.total_recovered END AS active_cases,
         CASE WHEN row_number() OVER w = 1 THEN b.total_tested - b.total_tested
              ELSE b.total_tested - lag(b.total_tested) OVER w END AS new_tested,
         CASE WHEN row_number() OVER w = 1 THEN b.total_deaths - b.total_deaths
              ELSE b.total_deaths - lag(b.total_deaths) OVER w END AS new_deaths
  FROM base b LEFT JOIN pop p ON b.region = p.region
  WINDOW w AS (PARTITION BY b.region ORDER BY b.date)),
panel AS (
  SELECT region, population, date,
         total_cases, {_rate('total_cases', 100000)} AS cases_per_100000,
         active_cases, {_rate('active_cases', 100000)} AS active_cases_per_100000,
         new_cases, {_rate('new_cases', 100000)} AS new_cases_per_100000,
         total_deaths, new_deaths,
         CASE WHEN total_deaths IS NULL OR total_cases IS NULL THEN 0.0
              WHEN total_cases = 0 THEN CASE WHEN total_deaths > 0 THEN CAST('Infinity' AS DOUBLE) ELSE 0.0 END
              ELSE {_r2('CAST(total_deaths AS DOUBLE) / CAST(total_cases AS DOUBLE) * 100.0')} END
             AS case_fatality_rate,
         {_rate('total_deaths', 100000)} AS mortality_per_100000,
         total_tested, new_tested, {_rate('total_tested', 1000)} AS tests_per_1000
  FROM derived)"""

WITH_PANEL = f"WITH {TOKENS_CTE},\n{LINES_CTE},\n{LATEST_CTE},\n{BASE_CTE},\n{POPULATION_CTE},\n{PANEL_CTE}"
WITH_LATEST = f"WITH {TOKENS_CTE},\n{LINES_CTE},\n{LATEST_CTE}"
_PANEL_SELECT = ", ".join(PANEL_COLUMNS)

SCAN_FEED_CSV_SQL = f"WITH {TOKENS_CTE} SELECT * FROM tok"

PROJECT_RENAME_SQL = f"""WITH {TOKENS_CTE}
SELECT prname AS region, date, numdeaths AS total_deaths, numtotal AS total_cases,
       numrecover AS total_recovered, numtested AS total_tested, numtoday AS new_cases, fetch_id
FROM tok"""

_STRIP = "regexp_replace({0}, '[^0-9]', '', 'g') AS {1}"
STRIP_NON_DIGITS_SQL = f"""WITH {TOKENS_CTE}
SELECT prname AS region, date, {_STRIP.format('numdeaths', 'total_deaths')},
       {_STRIP.format('numtotal', 'total_cases')}, {_STRIP.format('numrecover', 'total_recovered')},
       {_STRIP.format('numtested', 'total_tested')}, {_STRIP.format('numtoday', 'new_cases')}, fetch_id
FROM tok"""

_CAST = "TRY_CAST(regexp_replace({0}, '[^0-9]', '', 'g') AS BIGINT) AS {1}"
CAST_NUMERIC_SQL = f"""WITH {TOKENS_CTE}
SELECT prname AS region, date, {_CAST.format('numdeaths', 'total_deaths')},
       {_CAST.format('numtotal', 'total_cases')}, {_CAST.format('numrecover', 'total_recovered')},
       {_CAST.format('numtested', 'total_tested')}, {_CAST.format('numtoday', 'new_cases')}, fetch_id
FROM tok"""

ABS_NUMERIC_SQL = f"""WITH {TOKENS_CTE}
SELECT prname AS region, date, {_count('numdeaths')} AS total_deaths, {_count('numtotal')} AS total_cases,
       {_count('numrecover')} AS total_recovered, {_count('numtested')} AS total_tested,
       {_count('numtoday')} AS new_cases, fetch_id
FROM tok"""

PARSE_DATE_SQL = f"WITH {TOKENS_CTE},\n{LINES_CTE} SELECT * FROM lines"

FILTER_EXCLUDE_PREFIX_SQL = (f"WITH {TOKENS_CTE},\n{LINES_CTE} SELECT * FROM lines "
                             "WHERE NOT coalesce(starts_with(region, 'Repatriated'), false)")

FILTER_START_DATE_SQL = (f"WITH {TOKENS_CTE},\n{LINES_CTE} SELECT * FROM lines "
                         "WHERE NOT coalesce(starts_with(region, 'Repatriated'), false) "
                         "AND date >= DATE '2020-03-21'")

FEED_LATEST_REVISION_SQL = (f"{WITH_LATEST} SELECT region, date, total_deaths, total_cases, "
                            "total_recovered, total_tested, new_cases, fetch_id FROM latest")

SCAN_POPULATION_SQL = f"WITH {POPULATION_CTE} SELECT * FROM pop"

INDICATOR_PANEL_SQL = f"{WITH_PANEL} SELECT {_PANEL_SELECT} FROM panel"
PROJECT_PANEL_SQL = INDICATOR_PANEL_SQL

JOIN_POPULATION_SQL = f"""WITH {TOKENS_CTE},\n{LINES_CTE},\n{LATEST_CTE},\n{BASE_CTE},\n{POPULATION_CTE}
SELECT b.region, b.date, p.population, b.total_deaths, b.total_cases, b.total_recovered, b.total_tested,
       b.new_cases
FROM base b LEFT JOIN pop p ON b.region = p.region"""

CUMULATIVE_TO_DELTA_SQL = f"""{WITH_PANEL}
SELECT region, date, total_tested, new_tested, total_deaths, new_deaths FROM panel"""

MASK_BEFORE_DATE_SQL = f"""WITH {TOKENS_CTE},\n{LINES_CTE},\n{LATEST_CTE},\n{BASE_CTE}
SELECT region, date, CASE WHEN date >= DATE '2020-04-18' THEN total_recovered END AS total_recovered
FROM base"""

ACTIVE_CASES_SQL = f"{WITH_PANEL} SELECT region, date, active_cases FROM panel"

CASE_FATALITY_RATE_SQL = f"{WITH_PANEL} SELECT region, date, case_fatality_rate FROM panel"

PER_CAPITA_RATES_SQL = f"""{WITH_PANEL}
SELECT region, date, cases_per_100000, active_cases_per_100000, new_cases_per_100000,
       mortality_per_100000, tests_per_1000 FROM panel"""

ROUND_RATES_SQL = f"""WITH {TOKENS_CTE},\n{LINES_CTE},\n{LATEST_CTE},\n{BASE_CTE},\n{POPULATION_CTE},
raw AS (
  SELECT b.region, b.date, CAST(b.total_cases AS DOUBLE) / CAST(p.population AS DOUBLE) * 100000.0 AS raw
  FROM base b JOIN pop p ON b.region = p.region
  WHERE p.population > 0 AND b.total_cases IS NOT NULL)
SELECT region, date, raw, {_r2('raw')} AS rounded FROM raw"""

CAST_COUNTS_SQL = f"""{WITH_PANEL}
SELECT region, date, population, total_cases, active_cases, new_cases, total_deaths, new_deaths,
       total_tested, new_tested FROM panel"""

ORDER_SERIES_SQL = INDICATOR_PANEL_SQL

DATE_BOUNDS_SQL = f"{WITH_PANEL} SELECT min(date) AS first_date, max(date) AS last_date FROM panel"

_ALL_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in PANEL_COLUMNS)

FILTER_COMPLETE_ROWS_SQL = f"{WITH_PANEL} SELECT {_PANEL_SELECT} FROM panel WHERE {_ALL_PRESENT}"

COMPLETE_DATE_BOUNDS_SQL = (f"{WITH_PANEL} SELECT min(date) AS first_complete, max(date) AS last_complete "
                            f"FROM panel WHERE {_ALL_PRESENT}")

DISTINCT_DATES_SINCE_SQL = f"{WITH_PANEL} SELECT DISTINCT date FROM panel WHERE date >= DATE '2020-05-01'"

FILTER_DATE_SQL = (f"{WITH_PANEL} SELECT {_PANEL_SELECT} FROM panel "
                   "WHERE date = (SELECT max(date) FROM panel)")

FILTER_REGION_SQL = f"{WITH_PANEL} SELECT {_PANEL_SELECT} FROM panel WHERE region = 'National'"

FILTER_DATE_RANGE_SQL = f"{WITH_PANEL} SELECT {_PANEL_SELECT} FROM panel"

FILTER_REGIONS_IN_SQL = FILTER_REGION_SQL

TOTAL_SNAPSHOT_SQL = (f"{WITH_PANEL} SELECT {_PANEL_SELECT} FROM panel WHERE region = 'National' "
                      "AND date = (SELECT max(date) FROM panel)")

TRAILING_DAYS_SQL = (f"{WITH_PANEL} SELECT {_PANEL_SELECT} FROM panel "
                     "WHERE date BETWEEN (SELECT max(date) FROM panel) - INTERVAL 30 DAY "
                     "AND (SELECT max(date) FROM panel)")

PROJECT_INDICATORS_SQL = f"{WITH_PANEL} SELECT cases_per_100000 AS indicator, region, date FROM panel"

REGION_SERIES_SQL = (f"{WITH_PANEL} SELECT cases_per_100000 AS indicator, region, date FROM panel "
                     "WHERE region = 'National'")

COMPARE_REGIONS_SQL = f"{WITH_PANEL} SELECT region, date, cases_per_100000 AS indicator FROM panel"

_ANY_MISSING_UNION = "\nUNION ALL ".join(
    f"SELECT date, '{name}' AS indicator, bool_or({name} IS NULL) AS any_missing FROM panel GROUP BY date"
    for name in INDICATOR_NAMES)
ANY_MISSING_SQL = f"{WITH_PANEL} {_ANY_MISSING_UNION}"

REGION_CATALOG_SQL = f"""{WITH_PANEL}, names AS (SELECT DISTINCT region FROM panel WHERE region IS NOT NULL)
SELECT region, CAST(row_number() OVER (ORDER BY region <> 'National', region) AS INTEGER) AS position
FROM names"""

FORMAT_DATES_SQL = f"""{WITH_PANEL}
SELECT DISTINCT date, strftime(date, '%Y-%m-%d') AS iso, strftime(date, '%d %B %Y') AS long,
       strftime(date, '%d %b %Y') AS short FROM panel"""

EXTRACT_SQL = f"""{WITH_PANEL}
SELECT region, strftime(date, '%Y-%m-%d') AS date, {', '.join(INDICATOR_NAMES)} FROM panel
WHERE region = 'National'
  AND date BETWEEN (SELECT max(date) FROM panel) - INTERVAL 30 DAY AND (SELECT max(date) FROM panel)"""


# ---- map statistics and classes -------------------------------------------------------------



def _unpivot(names, source: str = "panel") -> str:
    return "\nUNION ALL ".join(
        f"SELECT date, region, '{n}' AS indicator, CAST({n} AS DOUBLE) AS value FROM {source}" for n in names)


def _breaks(xs: str) -> str:
    """Eight breaks from a sorted list: x[floor(h)] + frac * (x[floor(h) + 1] - x[floor(h)]), h = (n - 1) * k / 7."""
    h = f"(((len({xs}) - 1) * k) / CAST(7 AS DOUBLE))"
    lo = f"CAST(floor({h}) AS BIGINT)"
    frac = f"({h} - floor({h}))"
    x_lo = f"{xs}[{lo} + 1]"
    x_hi = f"{xs}[least({lo} + 2, len({xs}))]"
    return (f"CASE WHEN len({xs}) > 0 THEN list_transform(range(0, 8), lambda k: "
            f"CASE WHEN {frac} = 0 THEN {x_lo} ELSE {x_lo} + {frac} * ({x_hi} - {x_lo}) END) END")


def _sorted_list(v: str, cond: str = "true") -> str:
    return f"list_sort(list({v}) FILTER (WHERE {v} IS NOT NULL AND {cond}))"


def _fin(v: str) -> str:
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _strict(b: str) -> str:
    return "(" + " AND ".join(f"{b}[{k}] < {b}[{k + 1}]" for k in range(1, 8)) + ")"


def _class(v: str, b: str) -> str:
    return "(1 + " + " + ".join(f"CAST({b}[{k}] <= {v} AS INTEGER)" for k in range(2, 8)) + ")"


def _position(v: str, lo: str, hi: str) -> str:
    return f"CASE WHEN isfinite({v}) THEN CASE WHEN {hi} = {lo} THEN 0.5 ELSE ({v} - {lo}) / ({hi} - {lo}) END END"


_QUANTILE_RULE = ("total_cases", "cases_per_100000", "total_tested", "tests_per_1000")
_ACTIVE_RULE = ("active_cases", "active_cases_per_100000")


def _method(ind: str, linear_day: str, b: str) -> str:
    q = ", ".join(f"'{n}'" for n in _QUANTILE_RULE)
    a = ", ".join(f"'{n}'" for n in _ACTIVE_RULE)
    rule = (f"CASE WHEN {ind} IN ({q}) THEN 'quantile' WHEN {ind} IN ({a}) THEN "
            f"CASE WHEN coalesce({linear_day}, false) THEN 'linear' ELSE 'quantile' END ELSE 'linear' END")
    return f"CASE WHEN ({rule}) = 'quantile' AND coalesce({_strict(b)}, false) THEN 'quantile' ELSE 'linear' END"


_REGIONS_CTE = "br AS (SELECT region, min(geometry) AS geometry FROM boundaries GROUP BY region)"
_LINEAR_DAYS_CTE = "linday AS (SELECT DISTINCT date FROM panel WHERE date >= DATE '2020-05-01')"


def _day_stats(name: str) -> str:
    return f"""{WITH_PANEL}, {_REGIONS_CTE},
vals AS (SELECT p.date, {_fin(f'CAST(p.{name} AS DOUBLE)')} AS v, br.region IS NOT NULL AS mapped
         FROM panel p LEFT JOIN br ON p.region = br.region),
st AS (SELECT date, CAST(count(v) FILTER (WHERE mapped) AS INTEGER) AS n_values,
              {_breaks(_sorted_list('v', 'mapped'))} AS breaks,
              min(v) FILTER (WHERE mapped) AS lo, max(v) FILTER (WHERE mapped) AS hi
       FROM vals GROUP BY date)"""


QUANTILE_BREAKS_SQL = _day_stats("cases_per_100000") + " SELECT date, n_values, breaks FROM st"

VALUE_DOMAIN_SQL = _day_stats("new_cases") + " SELECT date, lo, hi, n_values FROM st"

QUANTILE_CLASS_SQL = _day_stats("cases_per_100000") + f"""
SELECT p.date, p.region, CAST(p.cases_per_100000 AS DOUBLE) AS value,
       CASE WHEN isfinite(CAST(p.cases_per_100000 AS DOUBLE)) AND coalesce({_strict('st.breaks')}, false)
            THEN {_class('CAST(p.cases_per_100000 AS DOUBLE)', 'st.breaks')} END AS class
FROM panel p JOIN br ON p.region = br.region JOIN st ON st.date = p.date"""

LINEAR_SCALE_SQL = _day_stats("new_cases") + f"""
SELECT p.date, p.region, CAST(p.new_cases AS DOUBLE) AS value,
       {_position('CAST(p.new_cases AS DOUBLE)', 'st.lo', 'st.hi')} AS position
FROM panel p JOIN br ON p.region = br.region JOIN st ON st.date = p.date"""

MAP_CLASSES_ALL_DATES_SQL = f"""{WITH_PANEL}, {_REGIONS_CTE}, {_LINEAR_DAYS_CTE},
mapped AS (SELECT p.* FROM panel p JOIN br ON p.region = br.region),
long AS ({_unpivot(INDICATOR_NAMES, 'mapped')}),
st AS (SELECT date, indicator,
              {_breaks(_sorted_list(_fin('value')))} AS breaks,
              min({_fin('value')}) AS lo, max({_fin('value')}) AS hi
       FROM long GROUP BY date, indicator),
sm AS (SELECT st.*, {_method('st.indicator', 'linday.date IS NOT NULL', 'st.breaks')} AS method
       FROM st LEFT JOIN linday ON linday.date = st.date)
SELECT l.date, l.indicator, l.region, l.value, sm.method,
       CASE WHEN sm.method = 'quantile' AND isfinite(l.value) THEN {_class('l.value', 'sm.breaks')} END AS class,
       CASE WHEN sm.method = 'linear' THEN {_position('l.value', 'sm.lo', 'sm.hi')} END AS position
FROM long l JOIN sm ON sm.date = l.date AND sm.indicator = l.indicator"""

ANTI_JOIN_DATES_SQL = f"""{WITH_PANEL}
SELECT DISTINCT on_date AS date FROM view_requests r
WHERE on_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM panel p WHERE p.date = r.on_date AND p.date >= DATE '2020-05-01')"""

_PANEL_NO_REGION = [c for c in PANEL_COLUMNS if c != "region"]


def _snapshot_select(first: str | None, day: str) -> str:
    cols = [c for c in _PANEL_NO_REGION if c != first]
    lead = f"d.{first}, " if first else ""
    return (f"SELECT {lead}br.region, " + ", ".join(f"d.{c}" for c in cols) + ", br.geometry "
            f"FROM (SELECT * FROM panel WHERE date = {day}) d RIGHT JOIN br ON d.region = br.region")


JOIN_BOUNDARIES_SQL = f"{WITH_PANEL}, {_REGIONS_CTE} " + _snapshot_select(None, "(SELECT max(date) FROM panel)")

REGION_SNAPSHOT_SQL = (f"{WITH_PANEL}, {_REGIONS_CTE} "
                       + _snapshot_select("cases_per_100000", "(SELECT max(date) FROM panel)"))


def _effective_cte(name: str) -> str:
    return f"""eff AS (
  SELECT CASE WHEN coalesce((SELECT bool_or({name} IS NULL) FROM panel
                              WHERE date = (SELECT max(date) FROM panel)), false)
                   AND (SELECT max(date) FROM panel WHERE {_ALL_PRESENT}) IS NOT NULL
              THEN (SELECT max(date) FROM panel WHERE {_ALL_PRESENT})
              ELSE (SELECT max(date) FROM panel) END AS e)"""


SNAPSHOT_FALLBACK_SQL = (f"{WITH_PANEL}, {_REGIONS_CTE}, {_effective_cte('cases_per_100000')}, "
                         f"snap AS ({_snapshot_select('cases_per_100000', '(SELECT e FROM eff)')}) "
                         "SELECT snap.*, (SELECT e FROM eff) AS effective_date FROM snap")


def _classified_ctes(name: str) -> str:
    return f"""{WITH_PANEL}, {_REGIONS_CTE}, {_LINEAR_DAYS_CTE}, {_effective_cte(name)},
snap AS (SELECT br.region, (SELECT e FROM eff) AS effective_date, CAST(d.{name} AS DOUBLE) AS value, d.*
               EXCLUDE (region), br.geometry
         FROM (SELECT * FROM panel WHERE date = (SELECT e FROM eff)) d RIGHT JOIN br ON d.region = br.region),
st AS (SELECT {_breaks(_sorted_list(_fin('value')))} AS breaks,
              min({_fin('value')}) AS lo, max({_fin('value')}) AS hi FROM snap),
sm AS (SELECT st.*, {_method(f"'{name}'", '(SELECT e FROM eff) IN (SELECT date FROM linday)', 'st.breaks')}
              AS method FROM st),
cls AS (SELECT snap.*, sm.method,
               CASE WHEN sm.method = 'quantile' AND isfinite(snap.value)
                    THEN {_class('snap.value', 'sm.breaks')} END AS class,
               CASE WHEN sm.method = 'linear' THEN {_position('snap.value', 'sm.lo', 'sm.hi')} END AS position
        FROM snap, sm)"""


CLASSIFIED_SNAPSHOT_SQL = (_classified_ctes("cases_per_100000")
                           + " SELECT region, effective_date, value, method, class, position FROM cls")

SERIES_FALLBACK_SQL = f"""{WITH_PANEL},
b AS (SELECT min(date) AS lo, max(date) AS hi FROM panel),
fc AS (SELECT min(date) AS fc FROM panel WHERE {_ALL_PRESENT}),
gap AS (SELECT bool_or(active_cases IS NULL) AS g FROM panel, b
        WHERE region = 'National' AND date BETWEEN b.lo AND b.hi),
s AS (SELECT CASE WHEN coalesce(gap.g, false) AND fc.fc IS NOT NULL THEN fc.fc ELSE b.lo END AS s, b.hi
      FROM b, fc, gap)
SELECT p.active_cases AS indicator, p.region, p.date, s.s AS effective_from
FROM panel p, s WHERE p.region = 'National' AND p.date BETWEEN s.s AND s.hi"""


def _title(x: str) -> str:
    return f"array_to_string(list_transform(string_split({x}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"


CAPTION_COLUMNS_SQL = f"""{WITH_PANEL}, b AS (SELECT min(date) AS lo, max(date) AS hi FROM panel)
SELECT upper('cases per 100000'[1]) || lower('cases per 100000'[2:]) || ' as of ' || strftime(hi, '%d %B %Y')
           AS map_caption,
       'National: cases per 100000,' || chr(10) || strftime(lo, '%d %b %Y') || ' to ' || strftime(hi, '%d %b %Y')
           AS series_caption,
       {_title("'cases per 100000'")} || ' by Region' AS compare_caption
FROM b"""

_LABELS = (("total_cases", "Total cases:", "n"), ("cases_per_100000", "Cases per 100,000:", "r"),
           ("active_cases", "Active cases:", "n"), ("active_cases_per_100000", "Active cases per 100,000:", "r"),
           ("new_cases", "New cases:", "n"), ("new_cases_per_100000", "New cases per 100,000:", "r"),
           ("total_deaths", "Total deaths:", "n"), ("new_deaths", "New deaths:", "n"),
           ("case_fatality_rate", "Case fatality rate:", "r%"), ("mortality_per_100000", "Mortality per 100,000:", "r"),
           ("total_tested", "Total tested:", "n"), ("new_tested", "New tested:", "n"),
           ("tests_per_1000", "Tests per 1,000:", "r"))


def _rate_text(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN 'NA' WHEN {x} = CAST('Infinity' AS DOUBLE) THEN 'Inf' "
            f"WHEN abs({x}) < 0.005 THEN '0' "
            f"ELSE regexp_replace(regexp_replace(printf('%.2f', {x}), '0+$', ''), '\\.$', '') END")


def _summary(prefix: str = "") -> str:
    items = [f"coalesce({prefix}region, 'NA')", "'Date:'", f"coalesce(strftime({prefix}date, '%Y-%m-%d'), 'NA')"]
    for col, label, kind in _LABELS:
        items.append(f"'{label}'")
        c = f"{prefix}{col}"
        items.append(f"coalesce(CAST({c} AS VARCHAR), 'NA')" if kind == "n" else _rate_text(c))
        if kind.endswith("%"):
            items.append("'%'")
    return "concat_ws(' ', " + ", ".join(items) + ")"


SUMMARY_TEXT_SQL = f"{WITH_PANEL} SELECT region, date, {_summary()} AS summary FROM panel"

MAP_LAYER_SQL = (_classified_ctes("cases_per_100000") + f"""
SELECT region, effective_date, value, method, class, position,
       CASE WHEN date IS NOT NULL THEN {_summary()} END AS summary,
       'Cases per 100000 as of ' || strftime(effective_date, '%d %B %Y') AS caption, geometry
FROM cls""")

# ---- requests ---------------------------------------------------------------------------------

_NAMES_SQL = ", ".join(f"'{n}'" for n in INDICATOR_NAMES)
_COMPARABLE_SQL = ", ".join(f"'{n}'" for n in COMPARABLE_NAMES)

VALIDATION_CTE = f"""checked AS (
  SELECT request_id, view, CASE
    WHEN view IN ('map', 'region', 'compare') AND NOT coalesce(indicator IN ({_NAMES_SQL}), false)
      THEN 'unknown_indicator'
    WHEN view = 'extract'
         AND coalesce(len(list_filter(indicators, lambda x: NOT coalesce(x IN ({_NAMES_SQL}), false))) > 0, false)
      THEN 'unknown_indicator'
    WHEN view = 'compare' AND NOT coalesce(indicator IN ({_COMPARABLE_SQL}), false) THEN 'not_comparable'
    WHEN view = 'map' AND on_date IS NULL THEN 'missing_date'
    WHEN view IN ('region', 'extract') AND (date_from IS NULL OR date_to IS NULL) THEN 'missing_date'
    WHEN view IN ('region', 'extract') AND coalesce(len(regions), 0) = 0 THEN 'no_regions'
  END AS reason
  FROM view_requests)"""

REQUEST_VALIDATION_SQL = (f"WITH {VALIDATION_CTE} "
                          "SELECT request_id, view, reason IS NULL AS valid, reason FROM checked")


def _valid(view: str) -> str:
    return (f"(SELECT r.* FROM view_requests r JOIN checked c ON c.request_id = r.request_id "
            f"WHERE r.view = '{view}' AND c.reason IS NULL)")


SNAPSHOT_REQUESTS_BATCH_SQL = f"""{WITH_PANEL}, {VALIDATION_CTE}, {_REGIONS_CTE}, {_LINEAR_DAYS_CTE},
maps AS (SELECT request_id, on_date AS d, indicator AS i FROM {_valid('map')}),
long AS ({_unpivot(INDICATOR_NAMES)}),
miss AS (SELECT date, indicator, bool_or(value IS NULL) AS m FROM long GROUP BY date, indicator),
lc AS (SELECT max(date) AS lc FROM panel WHERE {_ALL_PRESENT}),
eff AS (SELECT maps.request_id, maps.i,
               CASE WHEN coalesce(miss.m, false) AND lc.lc IS NOT NULL THEN lc.lc ELSE maps.d END AS e
        FROM maps LEFT JOIN miss ON miss.date = maps.d AND miss.indicator = maps.i, lc),
mv AS (SELECT l.* FROM long l JOIN br ON l.region = br.region),
st AS (SELECT date, indicator,
              {_breaks(_sorted_list(_fin('value')))} AS breaks,
              min({_fin('value')}) AS lo, max({_fin('value')}) AS hi
       FROM mv GROUP BY date, indicator),
pairs AS (SELECT DISTINCT e, i FROM eff),
pm AS (SELECT pairs.e, pairs.i, st.breaks, st.lo, st.hi,
              {_method('pairs.i', 'linday.date IS NOT NULL', 'st.breaks')} AS method
       FROM pairs LEFT JOIN st ON st.date = pairs.e AND st.indicator = pairs.i
       LEFT JOIN linday ON linday.date = pairs.e),
layer AS (SELECT pm.*, br.region, mv.value FROM pm CROSS JOIN br
          LEFT JOIN mv ON mv.date = pm.e AND mv.indicator = pm.i AND mv.region = br.region)
SELECT eff.request_id, layer.region, layer.e AS effective_date, layer.value, layer.method,
       CASE WHEN layer.method = 'quantile' AND isfinite(layer.value)
            THEN {_class('layer.value', 'layer.breaks')} END AS class,
       CASE WHEN layer.method = 'linear' THEN {_position('layer.value', 'layer.lo', 'layer.hi')} END AS position
FROM eff JOIN layer ON layer.e = eff.e AND layer.i = eff.i"""

_SERIES_STARTS = f"""{WITH_PANEL}, {VALIDATION_CTE},
reqs AS (SELECT request_id, regions[1] AS rg, date_from, date_from AS lo, date_to AS hi, indicator AS i
         FROM {_valid('region')}),
long AS ({_unpivot(INDICATOR_NAMES)}),
fc AS (SELECT min(date) AS fc FROM panel WHERE {_ALL_PRESENT}),
gaps AS (SELECT q.request_id, bool_or(l.value IS NULL) AS g FROM reqs q
         JOIN long l ON l.region = q.rg AND l.indicator = q.i AND l.date BETWEEN q.lo AND q.hi
         WHERE lower(q.i) LIKE '%active%' GROUP BY q.request_id),
st AS (SELECT q.*, CASE WHEN coalesce(gaps.g, false) AND fc.fc IS NOT NULL THEN fc.fc ELSE q.lo END AS s
       FROM reqs q LEFT JOIN gaps ON gaps.request_id = q.request_id, fc)"""

SERIES_REQUESTS_BATCH_SQL = f"""{_SERIES_STARTS}
SELECT st.request_id, l.region, l.date, l.value AS indicator, st.s AS effective_from
FROM st JOIN long l ON l.region = st.rg AND l.indicator = st.i AND l.date BETWEEN st.s AND st.hi"""

_VALUE_CASE = "CASE indicator " + " ".join(
    f"WHEN '{n}' THEN CAST({n} AS DOUBLE)" for n in INDICATOR_NAMES) + " END"

EXTRACT_REQUESTS_BATCH_SQL = f"""{WITH_PANEL}, {VALIDATION_CTE},
reqs AS (SELECT request_id, unnest(list_distinct(regions)) AS rg, date_from AS lo, date_to AS hi,
                CASE WHEN coalesce(len(indicators), 0) = 0 THEN [NULL::VARCHAR]
                     ELSE list_distinct(indicators) END AS names
         FROM {_valid('extract')}),
rows AS (SELECT q.request_id, p.*, unnest(q.names) AS indicator FROM reqs q
         JOIN panel p ON p.region = q.rg AND p.date BETWEEN q.lo AND q.hi)
SELECT request_id, region, strftime(date, '%Y-%m-%d') AS date, indicator, {_VALUE_CASE} AS value FROM rows"""

REQUEST_ANSWER_FILES_SQL = f"""WITH answers AS ({EXTRACT_REQUESTS_BATCH_SQL}),
counted AS (SELECT request_id, region, count(*) AS records,
                   count(*) * 2 - count(indicator) - count(value) AS na_cells FROM answers GROUP BY ALL),
{VALIDATION_CTE},
asked AS (SELECT DISTINCT request_id FROM {_valid('extract')})
SELECT asked.request_id, 'request_id=' || asked.request_id AS folder, 'region,date,indicator,value' AS header, c.region,
       coalesce(c.records, 0) AS records, coalesce(c.na_cells, 0) AS na_cells
FROM asked LEFT JOIN counted c ON c.request_id = asked.request_id"""

SERIES_REQUESTS_SUMMARY_SQL = f"""{_SERIES_STARTS}
SELECT st.request_id, st.rg AS region, st.i AS indicator, st.date_from, st.hi AS date_to, st.s AS effective_from,
       (SELECT count(*) FROM panel p WHERE p.region = st.rg AND p.date BETWEEN st.s AND st.hi) AS row_count,
       st.s > st.hi AS reversed
FROM st"""

COMPARE_REQUESTS_BATCH_SQL = f"""{WITH_PANEL}, {VALIDATION_CTE},
counts AS (SELECT indicator, count(*) AS requests FROM {_valid('compare')} GROUP BY indicator),
long AS ({_unpivot(COMPARABLE_NAMES)})
SELECT l.indicator, l.region, l.date, l.value, counts.requests FROM long l JOIN counts ON counts.indicator = l.indicator"""

# ---- reports ----------------------------------------------------------------------------------

_TOK_DATE = "CASE WHEN trim(f.date) IN ('', 'NA', 'N/A') THEN NULL ELSE f.date END"
_PARSED = (f"CASE WHEN regexp_full_match({_TOK_DATE}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
           f"THEN CAST(try_strptime({_TOK_DATE}, '%d-%m-%Y') AS DATE) END")

FEED_QUARANTINE_SQL = f"""SELECT * FROM (
  SELECT f.prname, f.pruid, f.date, f.numdeaths, f.numtotal, f.numrecover, f.numtested, f.numtoday, f.fetch_id,
         f.note,
         CASE WHEN coalesce(x.status <> 'complete', true) THEN 'incomplete_download'
              WHEN {_TOK_DATE} IS NULL THEN 'missing_date'
              WHEN {_PARSED} IS NULL THEN 'bad_date' END AS reason
  FROM case_feed f LEFT JOIN feed_fetches x ON x.fetch_id = f.fetch_id) q
WHERE reason IS NOT NULL"""

_RAW_COUNTERS = ("numdeaths", "numtotal", "numrecover", "numtested", "numtoday")


def _tok_expr(c: str) -> str:
    return f"CASE WHEN trim({c}) IN ('', 'NA', 'N/A') THEN NULL ELSE {c} END"


_RAW_LINES_CTE = f"""lines AS (
  SELECT f.prname AS raw_prname, {_PARSED} AS date,
         {_count(_tok_expr('f.numdeaths'))} AS total_deaths, {_count(_tok_expr('f.numtotal'))} AS total_cases,
         {_count(_tok_expr('f.numrecover'))} AS total_recovered, {_count(_tok_expr('f.numtested'))} AS total_tested,
         {_count(_tok_expr('f.numtoday'))} AS new_cases, f.fetch_id
  FROM case_feed f)"""

FEED_VALIDATION_REPORT_SQL = f"""WITH {_RAW_LINES_CTE},
per AS (
  SELECT f.prname,
         count(*) AS lines,
         count(*) - count(DISTINCT (f.prname, f.pruid, f.date, f.numdeaths, f.numtotal, f.numrecover, f.numtested,
                                    f.numtoday, f.fetch_id, f.note)) AS repeated_lines,
         CAST(sum(CASE WHEN {_TOK_DATE} IS NOT NULL AND {_PARSED} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_dates,
         CAST(sum({' + '.join(f"CAST(TRY_CAST(regexp_replace({_tok_expr('f.' + c)}, '[^0-9]', '', 'g') AS BIGINT) IS NULL AS INTEGER)" for c in _RAW_COUNTERS)}) AS BIGINT)
             AS null_cells,
         CAST(sum({' + '.join(f"CAST(coalesce(regexp_matches({_tok_expr('f.' + c)}, '[0-9]') AND regexp_matches({_tok_expr('f.' + c)}, '[^0-9]'), false) AS INTEGER)" for c in _RAW_COUNTERS)}) AS BIGINT)
             AS altered_cells
  FROM case_feed f GROUP BY f.prname),
rev AS (
  SELECT raw_prname, count(*) AS revised_days FROM (
    SELECT l.raw_prname, l.date FROM lines l JOIN feed_fetches x ON x.fetch_id = l.fetch_id
    WHERE x.status = 'complete' AND l.date IS NOT NULL
    GROUP BY l.raw_prname, l.date
    HAVING count(DISTINCT (l.total_deaths, l.total_cases, l.total_recovered, l.total_tested, l.new_cases)) >= 2) d
  GROUP BY raw_prname)
SELECT per.prname, per.lines, per.repeated_lines, per.bad_dates, per.null_cells, per.altered_cells,
       CAST(coalesce(rev.revised_days, 0) AS BIGINT) AS revised_days
FROM per LEFT JOIN rev ON per.prname IS NOT DISTINCT FROM rev.raw_prname"""

SERIES_GAP_REPORT_SQL = f"""{WITH_PANEL},
span AS (SELECT region, unnest(generate_series(min(date), (SELECT max(date) FROM panel), INTERVAL 1 DAY))::DATE AS day
         FROM panel GROUP BY region),
missing AS (SELECT s.region, s.day FROM span s WHERE NOT EXISTS (
  SELECT 1 FROM panel p WHERE p.region IS NOT DISTINCT FROM s.region AND p.date = s.day)),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY region ORDER BY day) AS INTEGER) AS run FROM missing)
SELECT region, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days,
       max(day) = (SELECT max(date) FROM panel) AS stopped
FROM runs GROUP BY region, run"""

WEEKLY_REGION_REPORT_SQL = f"""{WITH_PANEL},
weeks AS (SELECT region, date - CAST(isodow(date) - 1 AS INTEGER) AS week_start, count(*) AS days, any_value(population) AS population,
                 CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
                 CAST(sum(new_tested) AS BIGINT) AS new_tested
          FROM panel GROUP BY ALL)
SELECT w.region, w.week_start, w.days, w.new_cases,
       CASE WHEN w.population > 0 THEN {_r2("w.new_cases::DOUBLE / w.population::DOUBLE * 100000")} END AS new_cases_per_100000,
       w.new_deaths, w.new_tested, w.new_cases - b.new_cases AS cases_change
FROM weeks w LEFT JOIN weeks b ON b.region IS NOT DISTINCT FROM w.region AND b.week_start = w.week_start - 7"""

COVERAGE_REPORT_SQL = f"""{WITH_PANEL},
s AS (SELECT region, true AS in_panel, false AS has_population, false AS has_boundary FROM panel
      UNION ALL SELECT region, false, population IS NOT NULL, false FROM pop
      UNION ALL SELECT region, false, false, true FROM boundaries)
SELECT region, bool_or(in_panel) AS in_panel, bool_or(has_population) AS has_population,
       bool_or(has_boundary) AS has_boundary
FROM s WHERE region IS NOT NULL GROUP BY region"""

LATE_ROWS_REPORT_SQL = f"""WITH {TOKENS_CTE},\n{LINES_CTE}
SELECT CAST(datediff('day', l.date, CAST(x.fetched_at AS DATE)) AS INTEGER) AS lag_days, count(*) AS lines,
       count(*) FILTER (WHERE l.region = 'National') AS national_lines
FROM lines l JOIN feed_fetches x ON x.fetch_id = l.fetch_id
WHERE x.status = 'complete' AND l.date IS NOT NULL
GROUP BY 1"""

REVISION_AUDIT_SQL = f"""{WITH_LATEST},
cl AS (SELECT l.*, x.fetched_at FROM lines l JOIN feed_fetches x ON x.fetch_id = l.fetch_id
       WHERE x.status = 'complete' AND l.date IS NOT NULL),
agg AS (SELECT region, date, count(DISTINCT fetch_id) AS downloads,
               count(DISTINCT (total_deaths, total_cases, total_recovered, total_tested, new_cases)) AS versions,
               min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
        FROM cl GROUP BY region, date),
first_dl AS (SELECT region, date, fetch_id FROM (
               SELECT region, date, fetch_id,
                      row_number() OVER (PARTITION BY region, date ORDER BY fetched_at, fetch_id) AS rn FROM cl) q
             WHERE rn = 1),
first_cases AS (SELECT c.region, c.date, max(c.total_cases) AS fc FROM cl c JOIN first_dl f
                ON c.region IS NOT DISTINCT FROM f.region AND c.date = f.date AND c.fetch_id = f.fetch_id
                GROUP BY c.region, c.date)
SELECT a.region, a.date, a.downloads, a.versions, a.first_fetched_at, a.last_fetched_at,
       lt.total_cases - fc.fc AS cases_change
FROM agg a
JOIN latest lt ON a.region IS NOT DISTINCT FROM lt.region AND a.date = lt.date
JOIN first_cases fc ON a.region IS NOT DISTINCT FROM fc.region AND a.date = fc.date"""

# ---- sources, sinks and stored tables ---------------------------------------------------------

SCAN_FEED_FALLBACK_SQL = """WITH pr AS (
  SELECT file_name, bool_or(status = 'complete') AS ok FROM feed_fetches WHERE source = 'primary' GROUP BY file_name),
chosen AS (
  SELECT fetch_id FROM feed_fetches WHERE source = 'primary' AND status = 'complete'
  UNION ALL
  SELECT fetch_id FROM (
    SELECT m.fetch_id, row_number() OVER (PARTITION BY m.file_name ORDER BY m.fetched_at DESC, m.fetch_id DESC) AS rn
    FROM feed_fetches m JOIN pr ON pr.file_name = m.file_name AND NOT pr.ok
    WHERE m.source = 'mirror' AND m.status = 'complete') q
  WHERE rn = 1
  UNION ALL
  SELECT fetch_id FROM feed_fetches WHERE source = 'national' AND status = 'complete')
SELECT * FROM case_feed WHERE fetch_id IN (SELECT fetch_id FROM chosen)"""

SINK_CSV_SQL = EXTRACT_SQL

EXTRACT_DOWNLOAD_JOB_SQL = f"""{WITH_PANEL}
SELECT region, strftime(date, '%Y-%m-%d') AS date, {", ".join(INDICATOR_NAMES)} FROM panel WHERE region IS NOT NULL"""

FEED_TO_PANEL_JOB_SQL = f"{WITH_PANEL} SELECT {_PANEL_SELECT}, strftime(date, '%Y-%m') AS month FROM panel"
PANEL_INCREMENTAL_MERGE_SQL = FEED_TO_PANEL_JOB_SQL
PANEL_STREAM_UPSERT_SQL = FEED_TO_PANEL_JOB_SQL

NATIONAL_LATEST_STREAM_SQL = (f"{WITH_PANEL} SELECT {_PANEL_SELECT} FROM panel WHERE region = 'National' "
                              "AND date = (SELECT max(date) FROM panel WHERE region = 'National')")

NATIONAL_MARKER_SQL = (f"{WITH_PANEL}, {_effective_cte('cases_per_100000')} "
                       f"SELECT region, date AS effective_date, {_summary()} AS summary FROM panel "
                       "WHERE region = 'National' AND date = (SELECT e FROM eff)")

_STORED = {"indicator_panel": (INDICATOR_PANEL_SQL, "date"), "region_catalog": (REGION_CATALOG_SQL, "NULL"),
           "map_layer": (MAP_LAYER_SQL, "effective_date"), "region_series": (REGION_SERIES_SQL, "date"),
           "compare_regions": (COMPARE_REGIONS_SQL, "date"), "extract": (EXTRACT_SQL, "date")}
DASHBOARD_REFRESH_JOB_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS name, count(*) AS row_count, CAST(min({day}) AS DATE) AS first_date, CAST(max({day}) AS DATE) AS last_date "
    f"FROM ({sql})" for name, (sql, day) in _STORED.items())
