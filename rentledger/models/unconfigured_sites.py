"""Listing extraction for sites without layout rules, using a model trained on the configured sites.

Page text is tokenised into candidate *values*: numbers, prices, dates and codes. On configured sites, the layout
rules map values to fields, which provides training data without manual labelling. A naive Bayes classifier learns
the field from a value's shape and context, then labels the values on the other sites. Pages are generated from
templates, so predictions are averaged over the values that appear between the same words on a page (soft voting).

Each unit name defines a listing. A value is assigned to the units that share its nearest common ancestor element:
a value in a unit's row to that unit only, a heading value to all units below. Floor plan pages are parsed as well.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rentledger.cleaning.quotes import join_by_link
from rentledger.extraction.layouts import LAYOUTS, read_listings
from rentledger.extraction.pages import (
    get_linked_pages,
    materialize_parsed,
    parse_pages,
    filter_sites_by_layout,
    start_pages,
)
from rentledger.functions.markup import (
    anchors,
    attribute,
    min_marker_depth,
    text_with_depth_markers,
    unmarked,
)
from rentledger.functions.measures import capture_day
from rentledger.functions.text import to_date, to_number, remove_literals
from rentledger.functions.urls import absolute_link

FIELDS = ("unit", "bedrooms", "baths", "sqft", "rent", "available")

_NUMBER_FIELDS = ("baths", "sqft", "rent")
_CAPTURE_KEYS = ("apartment", "page_id", "retrieved")
_PAGE_KEYS = (*_CAPTURE_KEYS, "url")
_INNERMOST = 1_000_000
# Canonical room and size terms, mapped to their common variants.
_ROOM_WORDS = {"bed": "br|bd|bdrm|bedroom", "bath": "ba|bth|bathroom"}
_SIZE_WORDS = {"sqft": "sf|sq|square"}
# New sites may break any known convention, so smoothing scales with the training set: no feature can rule out a field.
_SMOOTHING_SHARE = 0.002
_NO_BEDROOM = "Studio|Convertible"
_FREE_NOW = "Now|IMMEDIATE"
_VALUE_PATTERN = "|".join(
    (
        r"\b[A-Z][a-z]{2} \d{1,2}, \d{4}\b",
        r"\b\d{1,2}/\d{1,2}/\d{4}\b",
        rf"\b\d(?:\.\d)?(?=(?i:{'|'.join(_ROOM_WORDS.values())})\b)",
        r"\$?\b\d++(?:,\d{3})*+(?:\.\d++)?+(?![\w-])",
        r"\b[A-Za-z]*+\d[\w-]*+",
        rf"\b(?:{_NO_BEDROOM}|{_FREE_NOW})\b",
    )
)


def _value_shape(value: Column) -> Column:
    """Return a value's type if recognised, else mask digits as ``9`` and letters as ``a`` (``12B`` becomes ``99a``)."""
    shape = F.regexp_replace(F.regexp_replace(value, "[A-Za-z]", "a"), r"\d", "9")
    type_patterns = {"price": r"\$", "studio": _NO_BEDROOM, "now": _FREE_NOW}
    return F.coalesce(
        *(
            F.when(value.rlike(pattern), name)
            for name, pattern in type_patterns.items()
        ),
        shape,
    )


def _extract_next_word(following_text: Column | str) -> Column:
    """Return the canonical singular of the word after a value, unless a colon marks it as the next value's label."""
    word = F.lower(F.regexp_extract(following_text, r"\A[ /]?([A-Za-z]+?)s?\b(?!:)", 1))
    for canonical, variants in (_ROOM_WORDS | _SIZE_WORDS).items():
        word = F.regexp_replace(word, f"^({variants})$", canonical)
    return word


def _extract_site_texts(pages: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Extract ``text`` with depth markers from start pages and the other captured site pages they link to."""
    links = F.transform(
        anchors("page"), lambda anchor: absolute_link(attribute(anchor, "href"), "url")
    )
    text = text_with_depth_markers("page").alias("text")
    start_texts = materialize_parsed(
        parse_pages(pages).select(*_PAGE_KEYS, "run_id", text, links.alias("links"))
    )
    outlinks = start_texts.select(
        *_CAPTURE_KEYS,
        "run_id",
        F.explode(F.array_except("links", F.array("url"))).alias("href"),
    )
    targets = parse_pages(get_linked_pages(site_pages, outlinks)).select(
        "run_id", "url", F.col("url").alias("href"), text
    )
    linked_texts = join_by_link(outlinks, targets, ["page_id"], "inner")
    return start_texts.select(*_PAGE_KEYS, "text").union(
        linked_texts.select(*_PAGE_KEYS, "text")
    )


def _extract_candidate_values(pages: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Return one row per value in each page's text, with its ``position``, template ``slot`` and features (``clues``).

    ``bond`` increases with the depth of the nearest common ancestor element of this value and the previous one.
    """
    values, gaps = F.col("values"), F.col("gaps")
    contexts = F.arrays_zip(
        values.alias("value"),
        F.transform(
            "outlined", lambda gap: F.coalesce(min_marker_depth(gap), F.lit(_INNERMOST))
        ).alias("bond"),
        gaps.alias("before"),
        F.slice(gaps, 2, F.size(gaps)).alias("after"),
        F.slice(values, 2, F.size(values)).alias("following"),
    )
    number = to_number(remove_literals("value", ","))
    features = {
        "shape": _value_shape(F.col("value")),
        "magnitude": F.floor(4 * F.log(number)),
        "tens_digit": F.regexp_extract("value", r"\A\d+(\d)\d\z", 1),
        "word_before": F.lower(
            F.regexp_extract("before", r"\b([A-Za-z]++)[ .:#]*+\z", 1)
        ),
        "word_after": _extract_next_word("after"),
        "initials_after": F.substring(_extract_next_word("after"), 1, 2),
        "price_follows": F.col("following").startswith("$"),
    }
    tokens = (
        F.concat(F.lit(f"{name}="), F.nullif(feature.cast("string"), F.lit("")))
        for name, feature in features.items()
    )
    context_words = F.nullif(
        F.concat_ws(" ", features["word_before"], features["word_after"]), F.lit(" ")
    )
    # Without adjacent words, derive the slot from the markup depth, the value type and whether a price follows.
    value_type = F.regexp_replace(features["shape"], r"\A9[9,]{2,}\z", "number")
    context_key = F.coalesce(
        context_words, F.concat_ws(" ", "bond", value_type, features["price_follows"])
    )
    # Floor plan names such as B2 get a separate slot from unit names that follow the same word.
    slot = F.concat_ws(" ", context_key, F.col("value").rlike(r"\A[A-Z]\d\z"))
    return (
        _extract_site_texts(pages, site_pages)
        .withColumns(
            {
                "values": F.regexp_extract_all("text", F.lit(_VALUE_PATTERN), 0),
                "outlined": F.split("text", _VALUE_PATTERN),
            }
        )
        .withColumn("gaps", F.transform("outlined", unmarked))
        .select(*_PAGE_KEYS, F.posexplode(contexts).alias("position", "found"))
        .select(*_PAGE_KEYS, "position", "found.*")
        .where(F.isnotnull("value"))
        .withColumn("slot", slot)
        .select(
            *_PAGE_KEYS,
            "position",
            "slot",
            "bond",
            "value",
            "after",
            F.array_compact(F.array(*tokens)).alias("clues"),
        )
    )


def _build_training_examples(pages: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Label the values on configured pages with their ``field``, or ``other``.

    Excludes values that match multiple fields, and room counts that the rules derive from a plan name or do not extract.
    """
    labels = (
        read_listings(pages, site_pages, LAYOUTS)
        .unpivot("page_id", list(FIELDS), "field", "text")
        .select(
            "*",
            F.posexplode(F.regexp_extract_all("text", F.lit(_VALUE_PATTERN), 0)).alias(
                "index", "value"
            ),
        )
        .withColumn(
            "word",
            _extract_next_word(
                F.get(F.split("text", _VALUE_PATTERN), F.col("index") + 1)
            ),
        )
        .groupBy("page_id", "value")
        .agg(F.collect_set(F.struct("field", "word")).alias("uses"))
    )
    matches = F.filter(
        "uses",
        lambda label: (label["word"] == "")
        | (label["word"] == _extract_next_word("after")),
    )
    is_room_count = F.col("value").rlike(_NO_BEDROOM) | _extract_next_word(
        "after"
    ).isin(*_ROOM_WORDS)
    return (
        _extract_candidate_values(pages, site_pages)
        .join(labels, ["page_id", "value"], "left")
        .withColumn("fields", F.coalesce(F.array_distinct(matches["field"]), F.array()))
        .where((F.size("fields") == 1) | ((F.size("fields") == 0) & ~is_room_count))
        .select("clues", F.coalesce(F.get("fields", 0), F.lit("other")).alias("field"))
    )


def _predict_fields(values: DataFrame, examples: DataFrame) -> DataFrame:
    """Train a classifier on ``examples`` and add each value's predicted ``field`` and ``confidence``."""
    example_count = examples.count()
    if not example_count:
        return values.withColumns({"field": F.lit("other"), "confidence": F.lit(0.0)})
    stages = [
        StringIndexer(
            inputCol="field", outputCol="label", stringOrderType="alphabetAsc"
        ),
        CountVectorizer(inputCol="clues", outputCol="features"),
        NaiveBayes(smoothing=_SMOOTHING_SHARE * example_count),
    ]
    model = Pipeline(stages=stages).fit(examples)
    probabilities = vector_to_array(F.col("probability"))
    slot_window = Window.partitionBy(*_PAGE_KEYS, "slot")
    all_numeric = F.bool_and(
        to_number(remove_literals("value", "$", ",")).isNotNull()
    ).over(slot_window)

    def score_field(index: int, field: str) -> Column:
        confidence = F.round(F.avg(probabilities[index]).over(slot_window), 4)
        is_eligible = all_numeric if field in _NUMBER_FIELDS else F.lit(True)
        return F.when(
            is_eligible,
            F.struct(confidence.alias("confidence"), F.lit(field).alias("field")),
        )

    scores = (
        score_field(index, field)
        for index, field in enumerate(model.stages[0].labelsArray[0])
    )
    predictions = model.transform(values).withColumn(
        "winner", F.array_max(F.array(*scores))
    )
    return predictions.select(*values.columns, "winner.*")


def _assign_values_to_units(values: DataFrame) -> DataFrame:
    """Return one row per labelled value and unit it describes, with that unit's ``listing_pos`` and ``nearness``.

    A value is assigned to the previous unit unless it shares a deeper common ancestor with the next one. In that
    case it is treated as a heading and applies to all units up to the end of that ancestor element.
    """
    is_unit = F.col("field") == "unit"
    page_window = Window.partitionBy(*_PAGE_KEYS).orderBy("position")
    span_window = Window.partitionBy(*_PAGE_KEYS, "units_before").orderBy("position")
    values = (
        values.withColumn(
            "units_before", F.count_if(is_unit).over(page_window) - is_unit.cast("int")
        )
        .withColumn(
            "to_previous",
            F.when(
                F.col("units_before") > 0, F.min("bond").over(span_window)
            ).otherwise(-1),
        )
        .withColumn("to_next", F.min("bond").over(_following_rows_window(span_window)))
        .withColumn(
            "has_next", F.bool_or(is_unit).over(_following_rows_window(span_window))
        )
        .where(F.col("field") != "other")
    )
    is_heading = F.coalesce(
        F.col("has_next") & (F.col("to_next") > F.col("to_previous")), F.lit(False)
    )
    ancestor_depth = F.when(is_heading, F.col("to_next")).otherwise(
        F.col("to_previous")
    )
    first_unit = F.col("units_before") + (is_unit | is_heading).cast("int")
    record = F.struct(
        "position",
        "field",
        "value",
        "after",
        "confidence",
        is_heading.alias("is_heading"),
    )
    sorted_units = F.sort_array(
        F.collect_list(F.when(is_unit, F.struct("position", "to_previous")))
    )
    pages = values.groupBy(*_PAGE_KEYS).agg(
        sorted_units["to_previous"].alias("bonds"),
        F.collect_list(
            record.withField("nearness", ancestor_depth).withField(
                "first", first_unit.cast("int")
            )
        ).alias("values"),
    )

    def with_unit_count(value: Column) -> Column:
        following_depths = F.array_append(
            F.slice("bonds", value["first"] + 1, F.size("bonds")), -1
        )
        unit_count = F.array_position(
            F.transform(following_depths, lambda depth: depth < value["nearness"]), True
        )
        return value.withField(
            "units", F.when(value["is_heading"], unit_count).otherwise(1)
        )

    listing_pos = F.explode(F.sequence("first", F.col("first") + F.col("units") - 1))
    return pages.select(
        *_PAGE_KEYS, F.inline(F.transform("values", with_unit_count))
    ).withColumn("listing_pos", listing_pos)


def _following_rows_window(window: WindowSpec) -> WindowSpec:
    return window.orderBy(F.desc("position")).rowsBetween(Window.unboundedPreceding, -1)


def infer_listings(catalog: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Infer typed listings from sites without a known layout. Fields missing from a page are null.

    ``confidence`` is the minimum over the listing's values. The output is meant for review, not for loading.
    """
    examples = materialize_parsed(
        _build_training_examples(
            start_pages(site_pages, filter_sites_by_layout(catalog, LAYOUTS)),
            site_pages,
        )
    )
    unconfigured = catalog.where(F.isnull("layout") | ~F.col("layout").isin(*LAYOUTS))
    proximity_order = F.struct(-F.col("nearness"), "position")
    raw_listings = (
        _assign_values_to_units(
            _predict_fields(
                _extract_candidate_values(
                    start_pages(site_pages, unconfigured), site_pages
                ),
                examples,
            )
        )
        .groupBy(*_PAGE_KEYS, "listing_pos")
        .agg(
            *(
                F.min_by(
                    "value", F.when(F.col("field") == name, proximity_order)
                ).alias(name)
                for name in FIELDS
            ),
            F.bool_or(
                (F.col("field") == "bedrooms") & F.col("after").rlike(r"\bDen\b")
            ).alias("has_den"),
            F.min("confidence").alias("confidence"),
        )
        .where(F.isnotnull("unit") & (F.isnotnull("sqft") | F.isnotnull("rent")))
    )
    beds = F.when(F.col("has_den"), 1.5).when(F.col("bedrooms").rlike(_NO_BEDROOM), 0.0)
    available_date = F.when(F.col("available").rlike(_FREE_NOW), capture_day())
    return raw_listings.select(
        *_PAGE_KEYS,
        "listing_pos",
        "unit",
        beds.otherwise(to_number("bedrooms")).alias("beds"),
        *(
            to_number(remove_literals(name, "$", ",")).alias(name)
            for name in _NUMBER_FIELDS
        ),
        available_date.otherwise(to_date("available")).alias("available_date"),
        "confidence",
    )
