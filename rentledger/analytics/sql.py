"""Independent DuckDB SQL reference implementations that the tests compare the analytics queries against.

The statements are written for clarity rather than scalability.
"""

from rentledger.cleaning.sql import LISTING, number
from rentledger.defaults import AS_OF, TREND_ORIGIN

TODAY = f"DATE '{AS_OF}'"

HISTORY = f"""
history AS (
    SELECT * REPLACE (if(isnan(rent), NULL, rent) AS rent), retrieved::DATE AS day FROM availabilities),
daily AS (
    SELECT *, count(*) OVER (PARTITION BY apartment, unit, day) AS copies FROM history
    QUALIFY row_number() OVER (PARTITION BY apartment, unit, day ORDER BY retrieved DESC, id DESC) = 1),
today AS (SELECT * FROM history WHERE day = {TODAY}),
soon AS (SELECT * FROM today WHERE available_date <= day + 5)"""

RENT_STATS = "count(*) AS listings, count(rent) AS priced, avg(rent) AS mean_rent, median(rent) AS median_rent"
RATIO = "rent / nullif(sqft, 0)"

_COLLECTED = """
collected AS (
    SELECT *, lag(day) OVER timeline AS previous_day, lead(day) OVER timeline AS next_day
    FROM (SELECT DISTINCT apartment, day FROM history) WINDOW timeline AS (PARTITION BY apartment ORDER BY day))"""

_SPELLS = """
opened AS (
    SELECT apartment, unit, day, previous_day, next_day,
           coalesce(lag(day) OVER (PARTITION BY apartment, unit ORDER BY day) <> previous_day, true) AS opens
    FROM daily JOIN collected USING (apartment, day)),
numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY apartment, unit ORDER BY day))::INT AS spell_no FROM opened),
spells AS (
    SELECT apartment, unit, spell_no, min(day) AS first_day, max(day) AS last_day,
           (max(day) - min(day) + 1)::INT AS days_on_market,
           first(rent ORDER BY retrieved, id) FILTER (rent IS NOT NULL) AS first_rent,
           last(rent ORDER BY retrieved, id) FILTER (rent IS NOT NULL) AS last_rent,
           bool_and(next_day IS NOT NULL) AS ended,
           first(beds ORDER BY retrieved, id) AS beds, bool_and(previous_day IS NOT NULL) AS start_seen
    FROM history JOIN numbered USING (apartment, unit, day) GROUP BY apartment, unit, spell_no)"""

PROFILE_HISTORY_SQL = f"""WITH {HISTORY}
SELECT column_name, position::INT AS position, data_type, total_rows, filled, total_rows - filled AS missing
FROM (
    SELECT unnest(string_split('id, {LISTING}', ', ')) AS column_name, unnest(range(1, 12)) AS position,
           unnest(['bigint', 'string', 'string', 'string', 'string', 'double', 'double', 'double', 'double',
                   'date', 'timestamp_ntz']) AS data_type,
           count(*) AS total_rows,
           unnest([count(id), count(apartment), count(plan), count(unit), count(bedrooms), count(beds), count(baths),
                   count(sqft), count(rent), count(available_date), count(retrieved)]) AS filled
    FROM history)"""

DEDUPE_DAILY_SQL = f"WITH {HISTORY} SELECT id, {LISTING}, day, copies FROM daily"

FILL_MISSING_RENTS_SQL = f"""WITH {HISTORY}
SELECT id, apartment, unit, retrieved, last_value(rent IGNORE NULLS) OVER so_far AS filled_rent,
       last_value(if(rent IS NULL, NULL, id) IGNORE NULLS) OVER so_far AS source_id,
       (day - last_value(if(rent IS NULL, NULL, day) IGNORE NULLS) OVER so_far)::INT AS age_days
FROM history WINDOW so_far AS (PARTITION BY apartment, unit ORDER BY retrieved, id) QUALIFY rent IS NULL"""

SNAPSHOT_TODAY_SQL = f"WITH {HISTORY} SELECT id, {LISTING} FROM today"

AVAILABLE_SOON_SQL = f"WITH {HISTORY} SELECT id, {LISTING}, (available_date - day)::INT AS days_until FROM soon"

CURRENT_LISTINGS_SQL = f"""WITH {HISTORY}
SELECT id, {LISTING}, (max(day) OVER () - day)::INT AS age_days FROM daily
QUALIFY day = max(day) OVER (PARTITION BY apartment)"""

DAILY_AVAILABLE_SQL = (
    f"WITH {HISTORY} SELECT day, count(*) AS listings FROM history GROUP BY ALL"
)

AVAILABLE_TODAY_BY_APARTMENT_SQL = (
    f"WITH {HISTORY} SELECT apartment, count(*) AS listings FROM today GROUP BY ALL"
)

AVAILABLE_BY_APARTMENT_BEDS_SQL = f"WITH {HISTORY} SELECT apartment, beds, count(*) AS listings FROM today GROUP BY ALL"

AVAILABLE_SOON_BY_APARTMENT_SQL = (
    f"WITH {HISTORY} SELECT apartment, count(*) AS listings FROM soon GROUP BY ALL"
)

AVAILABLE_SOON_BY_BEDS_SQL = (
    f"WITH {HISTORY} SELECT beds, count(*) AS listings FROM soon GROUP BY ALL"
)

AVAILABILITY_MATRIX_SQL = f"""WITH {HISTORY}
SELECT apartment, count(*) FILTER (beds = 0) AS beds_0, count(*) FILTER (beds = 1) AS beds_1,
       count(*) FILTER (beds = 1.5) AS beds_1_5, count(*) FILTER (beds = 2) AS beds_2,
       count(*) FILTER (beds = 3) AS beds_3, count(*) FILTER (beds = 4) AS beds_4,
       count(*) FILTER (beds NOT IN (0, 1, 1.5, 2, 3, 4)) AS beds_other, count(*) AS total
FROM today GROUP BY apartment"""

DAILY_AVAILABLE_BY_APARTMENT_SQL = f"""WITH {HISTORY}
SELECT *, units - lag(units) OVER (PARTITION BY apartment ORDER BY day) AS change
FROM (SELECT apartment, day, count(*) AS listings, count(DISTINCT unit) AS units FROM history GROUP BY ALL)"""

DAILY_AVAILABLE_BY_BEDS_SQL = f"""WITH {HISTORY},
grid AS (
    SELECT day, count(*) AS total, unnest((SELECT list(DISTINCT beds) FROM history)) AS beds FROM history GROUP BY day)
SELECT day, beds, count(id) AS listings, count(DISTINCT (apartment, unit)) FILTER (id IS NOT NULL) AS units,
       count(id) / total AS share
FROM grid LEFT JOIN history USING (day, beds) GROUP BY day, beds, total"""

CAPTURE_GAPS_SQL = f"""WITH {HISTORY},
missed AS (
    SELECT apartment, unnest(generate_series(min(day), (SELECT max(day) FROM history), INTERVAL 1 DAY))::DATE AS day
    FROM history GROUP BY apartment
    EXCEPT SELECT apartment, day FROM history)
SELECT apartment, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS days,
       max(day) = (SELECT max(day) FROM history) AS ongoing
FROM (SELECT *, day - (row_number() OVER (PARTITION BY apartment ORDER BY day))::INT AS run FROM missed)
GROUP BY apartment, run"""

LISTING_FREQUENCY_SQL = f"""WITH {HISTORY}
SELECT apartment, count(*) AS units, collected_days, first_seen, last_seen, avg(listed) AS mean_listed_days,
       median(listed) AS median_listed_days, avg(listed) / collected_days AS frequency
FROM (SELECT apartment, unit, count(*) AS listed FROM daily GROUP BY ALL)
JOIN (
    SELECT apartment, count(DISTINCT day) AS collected_days, min(day) AS first_seen, max(day) AS last_seen
    FROM history GROUP BY ALL) USING (apartment)
GROUP BY apartment, collected_days, first_seen, last_seen"""

LISTING_CHURN_SQL = f"""WITH {HISTORY}
SELECT apartment, day, previous_day, len(listed) AS units,
       len(listed) - len(list_intersect(listed, earlier)) AS new_units,
       len(earlier) - len(list_intersect(listed, earlier)) AS gone_units
FROM (
    SELECT *, lag(day) OVER timeline AS previous_day, coalesce(lag(listed) OVER timeline, []) AS earlier
    FROM (SELECT apartment, day, list(unit) AS listed FROM daily GROUP BY ALL)
    WINDOW timeline AS (PARTITION BY apartment ORDER BY day))"""

LISTING_SPELLS_SQL = f"WITH {HISTORY}, {_COLLECTED}, {_SPELLS} SELECT * EXCLUDE (beds, start_seen) FROM spells"

TIME_ON_MARKET_CURVE_SQL = f"""WITH {HISTORY}, {_COLLECTED}, {_SPELLS},
endings AS (SELECT beds, days_on_market AS days, count(*) AS ended FROM spells WHERE start_seen AND ended GROUP BY ALL)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY beds ORDER BY days) AS still_listed
FROM (
    SELECT beds, days,
           (SELECT count(*) FROM spells s WHERE start_seen AND s.beds = e.beds AND days_on_market >= e.days) AS at_risk,
           ended
    FROM endings e)"""

RENT_CHANGES_SQL = f"""WITH {HISTORY}
SELECT *, rent - previous_rent AS change, 100 * (rent - previous_rent) / nullif(previous_rent, 0) AS change_pct
FROM (
    SELECT *, lag(day) OVER timeline AS previous_day, lag(rent) OVER timeline AS previous_rent
    FROM (
        SELECT apartment, unit, day, last(rent ORDER BY retrieved, id) AS rent
        FROM history WHERE rent IS NOT NULL GROUP BY apartment, unit, day)
    WINDOW timeline AS (PARTITION BY apartment, unit ORDER BY day))
WHERE rent <> previous_rent"""

MEAN_RENT_APARTMENT_BEDS_SQL = f"""WITH {HISTORY}
SELECT apartment, beds, count(rent) AS priced, avg(rent) AS mean_rent FROM today GROUP BY ALL"""

MEAN_RENT_SELECTED_BEDS_SQL = (
    f"SELECT * FROM ({MEAN_RENT_APARTMENT_BEDS_SQL}) WHERE beds IN (0, 1, 1.5, 2)"
)

RENT_STATS_OVERALL_SQL = f"WITH {HISTORY} SELECT {RENT_STATS} FROM history"

RENT_STATS_BY_APARTMENT_SQL = (
    f"WITH {HISTORY} SELECT apartment, {RENT_STATS} FROM history GROUP BY ALL"
)

RENT_STATS_BY_BEDS_SQL = (
    f"WITH {HISTORY} SELECT beds, {RENT_STATS} FROM history GROUP BY ALL"
)

RENT_CUBE_SQL = f"""WITH {HISTORY}
SELECT ['apartment_beds', 'apartment', 'beds', 'all'][grouping(apartment, beds) + 1] AS level, apartment, beds,
       {RENT_STATS}
FROM history GROUP BY CUBE (apartment, beds)"""

RENT_TREND_DAILY_SQL = f"""WITH {HISTORY},
trend AS (
    SELECT ['apartment', 'beds', 'all'][grouping(apartment, beds)] AS level, apartment, beds, day, {RENT_STATS}
    FROM history GROUP BY GROUPING SETS ((day), (day, beds), (day, apartment)))
SELECT t.* EXCLUDE (listings), w.median_rent AS median_week_before
FROM trend t LEFT JOIN trend w
  ON w.day = t.day - 7 AND w.apartment IS NOT DISTINCT FROM t.apartment AND w.beds IS NOT DISTINCT FROM t.beds"""

RENT_SLOPE_SQL = f"""WITH {HISTORY}
SELECT apartment, beds, count(rent) AS points,
       CASE WHEN count(DISTINCT x) FILTER (rent IS NOT NULL) < 2 THEN NULL
            WHEN abs(regr_slope(rent, x)) <= 1e-9 THEN 0 ELSE regr_slope(rent, x) END AS slope,
       if(count(DISTINCT x) FILTER (rent IS NOT NULL) < 2, NULL, regr_intercept(rent, x)) AS intercept
FROM (SELECT *, day - DATE '{TREND_ORIGIN}' AS x FROM history) GROUP BY apartment, beds"""

RENT_OUTLIERS_SQL = f"""WITH {HISTORY}
SELECT id, apartment, unit, beds, rent, retrieved, usual_rent, if(rent * 3 < usual_rent, 'low', 'high') AS kind
FROM history JOIN (SELECT apartment, beds, median(rent) AS usual_rent FROM history GROUP BY ALL) USING (apartment, beds)
WHERE rent * 3 < usual_rent OR rent > 3 * usual_rent"""

RENT_PER_SQFT_SQL = f"""WITH {HISTORY}
SELECT *, rent_per_sqft / nullif(market_mean, 0) AS relative_price
FROM (
    SELECT id, apartment, unit, beds, day, {RATIO} AS rent_per_sqft,
           avg({RATIO}) OVER (PARTITION BY day, beds) AS market_mean
    FROM history)"""

PSF_BY_APARTMENT_SQL = f"""WITH {HISTORY}
SELECT apartment, count({RATIO}) AS priced, avg({RATIO}) AS mean_rent_per_sqft FROM history GROUP BY ALL"""

PSF_BY_BEDS_SQL = f"""WITH {HISTORY}
SELECT beds, count({RATIO}) AS priced, avg({RATIO}) AS mean_rent_per_sqft FROM history GROUP BY ALL"""

PSF_RANK_SQL = f"""WITH {HISTORY}
SELECT *, (dense_rank() OVER (PARTITION BY beds ORDER BY round(mean_rent_per_sqft, 9)))::INT AS price_rank
FROM (
    SELECT beds, apartment, count(*) AS priced, avg({RATIO}) AS mean_rent_per_sqft
    FROM history WHERE {RATIO} IS NOT NULL GROUP BY ALL)"""

BEST_VALUE_LISTINGS_SQL = f"""WITH {HISTORY}
SELECT beds, (row_number() OVER (PARTITION BY beds ORDER BY {RATIO}, id))::INT AS place,
       id, apartment, unit, sqft, rent, available_date, {RATIO} AS rent_per_sqft
FROM daily WHERE day = {TODAY} AND available_date <= day + 5 AND rent > 0 AND sqft > 0 QUALIFY place <= 10"""

COMPARABLE_UNITS_SQL = f"""WITH {HISTORY},
offers AS (SELECT * FROM daily WHERE day = {TODAY} AND rent > 0 AND sqft > 0)
SELECT o.id, (row_number() OVER (PARTITION BY o.id ORDER BY abs(c.sqft - o.sqft), c.id))::INT AS comp_rank,
       o.apartment, o.unit, o.rent, c.id AS comp_id, c.apartment AS comp_apartment, c.rent AS comp_rent,
       abs(c.sqft - o.sqft) AS sqft_gap
FROM offers o JOIN offers c ON c.beds = o.beds AND c.baths = o.baths AND c.apartment <> o.apartment
QUALIFY comp_rank <= 5"""

RECONCILE_FEED_WITH_SITES_SQL = f"""WITH {HISTORY},
feed AS (
    SELECT apartment, retrieved::DATE AS day, unit_number AS unit, true AS in_feed,
           max({number("translate(price, '$,', '')")}) AS feed_rent
    FROM feed_units JOIN property_catalog USING (feed_name) WHERE unit_number IS NOT NULL GROUP BY ALL)
SELECT apartment, day, unit, rent AS site_rent, feed_rent,
       CASE WHEN in_feed IS NULL THEN 'site_only' WHEN id IS NULL THEN 'feed_only'
            WHEN rent IS NULL OR feed_rent IS NULL THEN 'unpriced' WHEN feed_rent = rent THEN 'same'
            WHEN feed_rent > rent THEN 'feed_higher' ELSE 'feed_lower' END AS status
FROM (SELECT * FROM daily FULL JOIN feed USING (apartment, day, unit))
JOIN (SELECT apartment, day FROM feed INTERSECT SELECT apartment, day FROM history) USING (apartment, day)"""
