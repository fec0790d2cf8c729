"""Independent DuckDB SQL implementations of the cleaning queries, used as references in tests."""

from rentledger.functions.text import WHITE_SPACE

_SPACE = "[" + "".join(rf"\x{{{ord(character):x}}}" for character in WHITE_SPACE) + "]"
_TODAY = "strftime(retrieved, '%Y-%m-%d')"

LISTING = "apartment, plan, unit, bedrooms, beds, baths, sqft, rent, available_date, retrieved"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _remove(expr: str, *literals: str) -> str:
    for literal in literals:
        expr = f"replace({expr}, '{literal}', '')"
    return expr


def _remove_and_trim(expr: str, *literals: str) -> str:
    return _trim(_remove(expr, *literals))


def number(expr: str) -> str:
    """Build SQL that casts a plain decimal string to DOUBLE and yields NULL for anything else."""
    return rf"TRY_CAST(regexp_extract({_trim(expr)}, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE)"


def build_validation_sql(texts: str) -> str:
    """Build SQL that casts the listing strings in the ``texts`` relation and adds ``reasons`` and ``loadable``."""
    return f"""
    SELECT * REPLACE (n_beds AS beds, n_baths AS baths, n_sqft AS sqft, n_rent AS rent, n_date AS available_date),
           len(reasons) = 0 AS loadable
    FROM (
        SELECT *, list_filter([
            CASE WHEN apartment IS NULL THEN 'apartment:null'
                 WHEN length(apartment) > 100 THEN 'apartment:too_long' END,
            CASE WHEN length(plan) > 50 THEN 'plan:too_long' END,
            CASE WHEN unit IS NULL THEN 'unit:null' WHEN length(unit) > 50 THEN 'unit:too_long' END,
            CASE WHEN bedrooms IS NULL THEN 'bedrooms:null' WHEN length(bedrooms) > 100 THEN 'bedrooms:too_long' END,
            CASE WHEN beds IS NULL THEN 'beds:null' WHEN n_beds IS NULL THEN 'beds:not_number' END,
            CASE WHEN baths IS NULL THEN 'baths:null' WHEN n_baths IS NULL THEN 'baths:not_number' END,
            CASE WHEN sqft IS NULL THEN 'sqft:null' WHEN n_sqft IS NULL THEN 'sqft:not_number' END,
            CASE WHEN rent IS NOT NULL AND n_rent IS NULL THEN 'rent:not_number' END,
            CASE WHEN available_date IS NULL THEN 'available_date:null'
                 WHEN n_date IS NULL THEN 'available_date:not_date' END
        ], lambda reason: reason IS NOT NULL) AS reasons
        FROM (
            SELECT *, {number("beds")} AS n_beds, {number("baths")} AS n_baths,
                   {number("sqft")} AS n_sqft, {number("rent")} AS n_rent,
                   CASE WHEN bare_date ~ '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' THEN try_strptime(bare_date, '%Y-%m-%d')
                        WHEN bare_date ~ '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}' THEN try_strptime(bare_date, '%m/%d/%Y')
                        WHEN bare_date ~ '[A-Z][a-z]{{2}} [0-9]{{1,2}}, [0-9]{{4}}'
                             THEN try_strptime(bare_date, '%b %d, %Y')
                   END::DATE AS n_date
            FROM (SELECT *, {_trim("available_date")} AS bare_date FROM ({texts}))))"""


_QUOTED = """
    SELECT r.*, coalesce(q.quotes, 0) AS quotes, q.quote_id, q.availability AS lease_availability, q.rent AS lease_rent
    FROM raw_listings r LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY run_id, href) AS quotes FROM lease_quotes
        QUALIFY row_number() OVER (PARTITION BY run_id, href ORDER BY retrieved DESC, quote_id DESC) = 1
    ) q ON q.run_id = r.run_id AND q.href = r.href"""


def _build_cleaning_sql(layouts: str, columns: str) -> str:
    return f"SELECT row_id, layout, apartment, retrieved, {columns} FROM ({_QUOTED}) r WHERE layout IN ({layouts})"


def _build_normalization_sql(texts: str) -> str:
    return f"SELECT row_id, {LISTING}, loadable FROM ({build_validation_sql(texts)})"


ENRICH_WITH_LEASE_SQL = f"""
SELECT row_id, apartment, unit, href, quotes, quote_id, lease_availability, lease_rent FROM ({_QUOTED})"""

ADVERTISED_VS_LEASE_RENT_SQL = rf"""
SELECT apartment, count(*) AS pairs, avg(shown) AS mean_advertised, avg(quoted) AS mean_lease,
       count(*) FILTER (quoted > shown) AS dearer, max(quoted - shown) AS max_gap
FROM (
    SELECT apartment,
           TRY_CAST(regexp_extract(replace(rent, ',', ''), '\$([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) AS shown,
           TRY_CAST(regexp_extract(replace(lease_rent, ',', ''), '\$([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) AS quoted
    FROM ({_QUOTED}))
WHERE shown IS NOT NULL AND quoted IS NOT NULL GROUP BY apartment"""

SOURCE_COUNTS_SQL = """
SELECT run_id, apartment, plan, count(*) AS listings, count(href) AS linked,
       (sum(count(*)) OVER site)::BIGINT AS site_listings, count(*) OVER site AS site_plans
FROM raw_listings GROUP BY run_id, apartment, plan WINDOW site AS (PARTITION BY run_id, apartment)"""

_TABLE_TEXTS = _build_cleaning_sql(
    "'price_table', 'link_table'",
    f"""
    {_remove_and_trim("r.unit", "Apt #:")} AS unit, {_remove_and_trim("r.plan", "Floor Plan:")} AS plan,
    {_remove_and_trim("r.bedrooms", "Beds:", "Bed")} AS label, label AS bedrooms,
    CASE WHEN layout = 'price_table' AND label LIKE '%Den%' THEN '1.5'
         WHEN label LIKE '%Studio%' OR label LIKE '%Convertible%' THEN '0' ELSE label END AS beds,
    {_remove_and_trim("r.baths", "Baths:", "Bath")} AS baths, {_remove_and_trim("r.sqft", "Size:", ",", "sf")} AS sqft,
    {_remove_and_trim("if(layout = 'price_table', r.rent, lease_rent)", "Price:", "$", ",")} AS rent,
    CASE WHEN layout = 'link_table' THEN {_remove_and_trim("lease_availability", "Available:")}
         WHEN available LIKE '%Now%' THEN {_TODAY} ELSE {_remove_and_trim("available", "Available:")} END AS available_date""",
)
NORMALIZE_TABLE_ROWS_SQL = _build_normalization_sql(_TABLE_TEXTS)

_BLOCK_TEXTS = _build_cleaning_sql(
    "'unit_blocks'",
    f"""
    r.unit, r.plan, r.sqft,
    string_split({_remove("string_split(r.plan, ' ')[-1]", "(", ")")}, '/') AS rooms, rooms[1] AS bedrooms,
    {_remove_and_trim("rooms[1]", "BR")} AS bed_label, if(bed_label = 'Studio', '0', bed_label) AS beds,
    {_remove_and_trim("rooms[-1]", "BA")} AS bath_label, if(bath_label = 'Studio', '1', bath_label) AS baths,
    {_remove("lease_rent", "$", ",")} AS rent, if(available LIKE '%Now%', {_TODAY}, available) AS available_date""",
)
NORMALIZE_BLOCK_ROWS_SQL = _build_normalization_sql(_BLOCK_TEXTS)

_SECTION_TEXTS = _build_cleaning_sql(
    "'plan_sections', 'plan_index', 'plan_buttons'",
    f"""
    r.plan, {_remove_and_trim("r.unit", "Apartment: #")} AS unit, {_remove_and_trim("r.sqft", "Sq. Ft.:", ",")} AS sqft,
    {_remove_and_trim("r.bedrooms", "Bedroom", "s")} AS label, label AS bedrooms, {_remove_and_trim("r.baths", "Bathroom", "s")} AS baths,
    if(label = 'Studio' OR layout = 'plan_sections' AND label LIKE '%Studio%', '0', label) AS beds,
    {_remove_and_trim("lease_rent", "$", ",")} AS rent,
    if(layout = 'plan_buttons', lease_availability, {_remove_and_trim("lease_availability", "Available:")}) AS available_date""",
)
NORMALIZE_SECTION_ROWS_SQL = _build_normalization_sql(_SECTION_TEXTS)

_CARD_TEXTS = _build_cleaning_sql(
    "'unit_cards'",
    f"""
    '' AS plan, {_remove_and_trim("r.unit", "#")} AS unit, {_remove("r.bedrooms", "Bed", "s")} AS label, label AS bedrooms,
    if(label LIKE '%Studio%', '0', label) AS beds, {_remove("r.baths", "Bath", "s")} AS baths,
    {_remove("r.sqft", "SQ.Ft", ",")} AS sqft, {_remove("r.rent", "$", "/mo", ",")} AS rent,
    if(available LIKE '%IMMEDIATE%', {_TODAY}, available) AS available_date""",
)
NORMALIZE_CARD_ROWS_SQL = _build_normalization_sql(_CARD_TEXTS)

_MODAL_TEXTS = _build_cleaning_sql(
    "'plan_modals'",
    f"""
    r.plan, r.unit, {_remove_and_trim("r.bedrooms", "Bed")} AS label, label AS bedrooms,
    if(label LIKE '%Studio%' OR label LIKE '%Convertible%', '0', label) AS beds,
    {_remove_and_trim("r.baths", "Bath")} AS baths, {_remove_and_trim("r.sqft", "SF", ",")} AS sqft, {_remove_and_trim("lease_rent", "$", ",")} AS rent,
    {_remove_and_trim("available", "Available ", "Available:")} AS available_date""",
)
NORMALIZE_MODAL_ROWS_SQL = _build_normalization_sql(_MODAL_TEXTS)

RAW_TEXTS = " UNION ALL BY NAME ".join(
    (_TABLE_TEXTS, _BLOCK_TEXTS, _SECTION_TEXTS, _CARD_TEXTS, _MODAL_TEXTS)
)

_FEED_TEXTS = f"""
    SELECT feed_name, apartment, model AS plan, unit_number AS unit, beds AS bedrooms, beds, baths,
           {_remove("sq_ft", ",")} AS sqft, {_remove("price", "$", ",")} AS rent,
           if(availability LIKE '%Now%', {_TODAY}, availability) AS available_date, retrieved
    FROM feed_units LEFT JOIN property_catalog USING (feed_name)"""

NORMALIZE_FEED_ROWS_SQL = (
    f"SELECT feed_name, {LISTING}, loadable FROM ({build_validation_sql(_FEED_TEXTS)})"
)
