"""Independent DuckDB reference queries for the end-to-end jobs. Tests compare each job's output with its query."""

from rentledger.analytics.sql import HISTORY, RATIO, RENT_STATS, TODAY
from rentledger.cleaning import sql as cleaning
from rentledger.cleaning.repairs import FIELDS
from rentledger.cleaning.sql import LISTING

_STAGED = f"""
staged AS ({cleaning.build_validation_sql("SELECT DISTINCT * FROM staged_listings")}),
delivered AS (
    SELECT {LISTING}, day, false AS is_staged, id FROM history
    UNION ALL SELECT {LISTING}, retrieved::DATE, true, row_id FROM staged WHERE loadable)"""

_AFTER_CSV = """nullif(apartment, '') AS apartment, nullif(plan, '') AS plan, nullif(unit, '') AS unit,
       nullif(bedrooms, '') AS bedrooms, beds, baths, sqft, rent, available_date, retrieved"""

_PERIOD_FIGURES = f"""count(*) AS listings, count(DISTINCT (apartment, unit)) AS units, count(DISTINCT day) AS days,
           avg(rent) AS mean_rent, median(rent) AS median_rent, avg({RATIO}) AS mean_rent_per_sqft"""

REBUILD_HISTORY_TABLE_SQL = (
    f"WITH {HISTORY} SELECT id, {LISTING}, day AS retrieved_date FROM history"
)

APPEND_WHOLE_BATCHES_SQL = f"""WITH {HISTORY}, {_STAGED}
SELECT batch_id, count(*) AS staged_rows, count(*) FILTER (NOT loadable) AS bad_rows, bool_and(loadable) AS committed,
       if(bool_and(loadable), count(*), 0) AS appended_rows
FROM staged GROUP BY batch_id"""

LOADABLE_STAGED_LISTINGS_SQL = (
    f"WITH {HISTORY}, {_STAGED} SELECT row_id, {LISTING} FROM staged WHERE loadable"
)

QUARANTINE_BAD_LISTINGS_SQL = f"""WITH {HISTORY}, {_STAGED}
SELECT row_id, batch_id, apartment, unit, reasons FROM staged WHERE NOT loadable"""

_REPAIRED_TEXTS = ", ".join(
    f"any_value(text) FILTER (field = '{name}') AS {name}" for name in FIELDS
)

RELOAD_REPAIRED_LISTINGS_SQL = f"""WITH
texts AS (
    SELECT DISTINCT 'staged' AS source, * FROM staged_listings
    UNION ALL BY NAME SELECT 'raw' AS source, * FROM ({cleaning.RAW_TEXTS})),
refused AS (SELECT source, row_id, reasons FROM ({cleaning.build_validation_sql("FROM texts")}) WHERE NOT loadable),
fields AS (
    FROM (SELECT *, apartment AS building FROM texts JOIN refused USING (source, row_id))
    UNPIVOT INCLUDE NULLS (text FOR field IN ({", ".join(FIELDS)}))),
ruled AS (
    SELECT source, row_id, retrieved, f.field, list_reduce(
        [[text]] || coalesce(list([old_text, new_text] ORDER BY rule_id) FILTER (old_text <> ''), []),
        lambda t, rule: if(contains(t[1], rule[1]), [replace(t[1], rule[1], rule[2])], t))[1] AS text
    FROM fields f LEFT JOIN rule_repairs r ON r.layout = f.layout AND r.field = f.field
        AND coalesce(r.apartment, building) = building
        AND list_contains([split_part(reason, ':', 1) FOR reason IN reasons], f.field)
    GROUP BY source, row_id, retrieved, f.field, f.text),
typed_in AS (
    SELECT source, row_id, retrieved, f.field, if(repair_id IS NULL, text, value) AS text
    FROM ruled f LEFT JOIN listing_repairs r
        ON r.field = f.field AND row_id = if(source = 'raw', raw_row_id, staged_row_id)
    QUALIFY row_number() OVER (PARTITION BY source, row_id, f.field ORDER BY repair_id DESC) = 1),
repaired AS (SELECT source, row_id, retrieved, {_REPAIRED_TEXTS} FROM typed_in GROUP BY ALL)
SELECT source, row_id, {LISTING}, reasons, loadable AS loaded FROM ({cleaning.build_validation_sql("FROM repaired")})"""

EXPORT_HISTORY_CSV_SQL = f"WITH {HISTORY} SELECT id, {_AFTER_CSV} FROM history"

EXPORT_SITE_DAY_CSV_SQL = f"""WITH {HISTORY}
SELECT {_AFTER_CSV} FROM today QUALIFY retrieved = max(retrieved) OVER (PARTITION BY today.apartment)"""

UPSERT_CURRENT_LISTINGS_SQL = f"""WITH {HISTORY}, {_STAGED}
SELECT {LISTING} FROM delivered
QUALIFY day = max(day) OVER (PARTITION BY apartment)
    AND row_number() OVER (PARTITION BY apartment, unit ORDER BY retrieved DESC, is_staged DESC, id DESC) = 1"""

REPLACE_RERUN_DAYS_SQL = f"""WITH {HISTORY}, {_STAGED}
SELECT apartment, day, max(retrieved) AS retrieved, count(*) FILTER (kept) AS kept_rows,
       count(*) FILTER (kept AND is_staged) AS staged_rows, count(*) FILTER (NOT kept) AS dropped_rows
FROM (SELECT *, retrieved = max(retrieved) OVER (PARTITION BY apartment, day) AS kept FROM delivered)
GROUP BY apartment, day"""

REFRESH_DAILY_SUMMARY_SQL = f"""WITH {HISTORY}, {_STAGED}
SELECT day, beds, {RENT_STATS}, bool_or(bool_or(is_staged)) OVER (PARTITION BY day) AS refreshed
FROM delivered GROUP BY day, beds"""

NORMALIZED_SITE_ROWS_SQL = f"""
SELECT * FROM (
    {cleaning.NORMALIZE_TABLE_ROWS_SQL} UNION ALL {cleaning.NORMALIZE_BLOCK_ROWS_SQL}
    UNION ALL {cleaning.NORMALIZE_SECTION_ROWS_SQL} UNION ALL {cleaning.NORMALIZE_CARD_ROWS_SQL}
    UNION ALL {cleaning.NORMALIZE_MODAL_ROWS_SQL})
JOIN (SELECT row_id, layout FROM raw_listings) USING (row_id)"""

UNION_SOURCES_SQL = f"""
SELECT layout AS source, {LISTING} FROM ({NORMALIZED_SITE_ROWS_SQL}) WHERE loadable
UNION ALL SELECT 'feed', {LISTING} FROM ({cleaning.NORMALIZE_FEED_ROWS_SQL}) WHERE loadable"""

PUBLISH_BUILDING_LISTINGS_SQL = f"""WITH {HISTORY},
latest AS (SELECT * FROM daily QUALIFY day = max(day) OVER (PARTITION BY apartment))
SELECT apartment, site_url, day, count(id)::INT AS unit_count, min(rent) AS min_rent, max(rent) AS max_rent,
       coalesce(list(struct_pack(unit, beds, baths, sqft, rent, available_date) ORDER BY beds, unit)
                FILTER (id IS NOT NULL), []) AS units
FROM property_catalog LEFT JOIN latest USING (apartment) GROUP BY apartment, site_url, day"""

ANALYZE_HISTORY_SQL = f"""WITH {HISTORY}
SELECT metric, day, apartment, beds, value::DOUBLE AS value FROM (
    SELECT 'units' AS metric, day, count(*) AS value FROM history GROUP BY day
    UNION ALL BY NAME SELECT 'units_today' AS metric, apartment, beds, count(*) AS value
        FROM today GROUP BY GROUPING SETS ((apartment), (apartment, beds))
    UNION ALL BY NAME SELECT 'units_soon' AS metric, apartment, beds, count(*) AS value
        FROM soon GROUP BY GROUPING SETS ((apartment), (beds))
    UNION ALL BY NAME SELECT 'mean_rent_today' AS metric, apartment, beds, avg(rent) AS value
        FROM today GROUP BY apartment, beds
    UNION ALL BY NAME SELECT 'mean_rent' AS metric, apartment, beds, avg(rent) AS value
        FROM history GROUP BY GROUPING SETS ((), (apartment), (beds)) HAVING count(*) > 0
    UNION ALL BY NAME SELECT 'median_rent' AS metric, apartment, beds, median(rent) AS value
        FROM history GROUP BY GROUPING SETS ((), (apartment), (beds)) HAVING count(*) > 0
    UNION ALL BY NAME SELECT 'mean_rent_per_sqft' AS metric, apartment, beds, avg({RATIO}) AS value
        FROM history GROUP BY GROUPING SETS ((apartment), (beds)))"""

REPORT_DAILY_SQL = f"""WITH {HISTORY},
present AS (SELECT * FROM daily WHERE day = {TODAY}),
earlier AS (SELECT * FROM daily WHERE day < {TODAY} QUALIFY day = max(day) OVER (PARTITION BY apartment))
SELECT apartment, max(e.day) AS previous_day, count(p.id) AS units,
       count(*) FILTER (p.available_date <= p.day + 5) AS soon_units, count(*) FILTER (e.id IS NULL) AS new_units,
       count(*) FILTER (p.id IS NULL) AS gone_units, count(*) FILTER (p.rent < e.rent) AS price_cuts,
       median(p.rent) AS median_rent
FROM present p FULL JOIN earlier e USING (apartment, unit) GROUP BY apartment HAVING count(p.id) > 0"""

REPORT_WEEKLY_SQL = f"""WITH {HISTORY},
weeks AS (
    SELECT date_trunc('week', day)::DATE AS week_start, apartment, {_PERIOD_FIGURES}
    FROM history GROUP BY GROUPING SETS ((week_start), (week_start, apartment)))
SELECT w.*, e.median_rent AS previous_median
FROM weeks w LEFT JOIN weeks e ON e.week_start = w.week_start - 7 AND e.apartment IS NOT DISTINCT FROM w.apartment"""

REPORT_MONTHLY_SQL = f"""WITH {HISTORY},
months AS (
    SELECT date_trunc('month', day)::DATE AS month_start, apartment, beds, {_PERIOD_FIGURES}
    FROM history GROUP BY GROUPING SETS ((month_start, beds), (month_start, apartment, beds)))
SELECT m.*, e.median_rent AS previous_median
FROM months m LEFT JOIN months e
  ON e.month_start = m.month_start - INTERVAL 1 MONTH AND e.beds = m.beds
 AND e.apartment IS NOT DISTINCT FROM m.apartment"""

LISTING_VERSIONS_SQL = f"""WITH {HISTORY},
starts AS (
    SELECT * FROM daily
    QUALIFY lag((plan, beds, baths, sqft, rent)) OVER (PARTITION BY apartment, unit ORDER BY day)
            IS DISTINCT FROM (plan, beds, baths, sqft, rent)),
periods AS (SELECT *, lead(day) OVER (PARTITION BY apartment, unit ORDER BY day) AS valid_to FROM starts)
SELECT apartment, unit, p.day AS valid_from, valid_to, max(d.day) AS last_seen, count(*) AS days_seen,
       p.plan, p.beds, p.baths, p.sqft, p.rent
FROM periods p JOIN daily d USING (apartment, unit)
WHERE d.day >= p.day AND (valid_to IS NULL OR d.day < valid_to) GROUP BY ALL"""

MARKET_DIGEST_FIGURES_SQL = f"""WITH {HISTORY},
periods AS (
    SELECT grain, date_trunc(grain, {TODAY})::DATE AS period_start FROM (VALUES ('day'), ('week'), ('month')) g(grain)),
spans AS (SELECT *, (SELECT max(day) FROM history WHERE day < period_start) AS previous_end FROM periods),
latest AS (
    SELECT *, day >= period_start AS now FROM spans JOIN history ON day BETWEEN period_start AND {TODAY}
        OR day BETWEEN previous_end - ({TODAY} - period_start)::INT AND previous_end
    QUALIFY row_number() OVER (PARTITION BY grain, now, apartment, unit ORDER BY retrieved DESC, id DESC) = 1),
figures AS (
    SELECT grain, beds, period_start, count(*) FILTER (now) AS units, median(rent) FILTER (now) AS median_rent,
           avg({RATIO}) FILTER (now) AS mean_rent_per_sqft,
           count(*) FILTER (now AND twice) AS matched_units, median(rent) FILTER (now AND twice) AS matched_median,
           count(*) FILTER (NOT now AND twice) AS previous_units,
           median(rent) FILTER (NOT now AND twice) AS previous_median
    FROM periods LEFT JOIN (SELECT *, count(DISTINCT now) OVER (PARTITION BY grain, apartment) = 2 AS twice FROM latest)
        USING (grain, period_start)
    GROUP BY grain, period_start, ROLLUP (beds))
SELECT DISTINCT * FROM figures"""
