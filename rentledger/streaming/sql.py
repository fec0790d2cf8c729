"""DuckDB batch queries that define each streaming job's expected output after all input is processed."""

from rentledger.analytics.sql import HISTORY
from rentledger.cleaning.sql import LISTING
from rentledger.plans.sql import NORMALIZED_SITE_ROWS_SQL

STREAM_INGEST_RAW_LISTINGS_SQL = f"""
SELECT row_id, {LISTING}, retrieved::DATE AS day FROM ({NORMALIZED_SITE_ROWS_SQL}) WHERE loadable
QUALIFY row_number() OVER (PARTITION BY apartment, unit, day ORDER BY retrieved DESC, row_id DESC) = 1"""

STREAM_DAILY_AVAILABLE_SQL = f"""WITH {HISTORY}
SELECT day, count(*) AS listings, count(*) FILTER (available_date <= day + 5) AS soon_listings, avg(rent) AS mean_rent
FROM history GROUP BY day"""

STREAM_CURRENT_LISTINGS_SQL = f"""WITH {HISTORY}
SELECT apartment, unit, min(retrieved) OVER same_unit AS first_seen, retrieved AS last_seen,
       count(*) OVER same_unit AS sightings, id, beds, rent, available_date,
       day = max(day) OVER (PARTITION BY apartment) AS on_offer
FROM history WINDOW same_unit AS (PARTITION BY apartment, unit)
QUALIFY row_number() OVER (PARTITION BY apartment, unit ORDER BY retrieved DESC, id DESC) = 1"""

STREAM_LEASE_ENRICHMENT_SQL = """
SELECT row_id, quote_id, apartment, r.href, q.availability AS lease_availability, q.rent AS lease_rent,
       q.retrieved AS quoted_at
FROM raw_listings r LEFT JOIN lease_quotes q
  ON q.run_id = r.run_id AND q.href = r.href AND q.retrieved BETWEEN r.retrieved AND r.retrieved + INTERVAL 12 HOUR
WHERE r.href IS NOT NULL"""

STREAM_RENT_DROPS_SQL = f"""WITH {HISTORY}
SELECT id, apartment, unit, retrieved, rent, lag(id) OVER timeline AS previous_id,
       lag(rent) OVER timeline AS previous_rent
FROM history WHERE rent > 0 WINDOW timeline AS (PARTITION BY apartment, unit ORDER BY retrieved, id)
QUALIFY 100 * rent <= 98 * previous_rent"""
