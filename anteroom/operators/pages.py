"""Parse fetched listing pages and validate that each can be stored in full."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    equal_null,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode_outer,
    regexp_replace,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from anteroom import schemas
from anteroom.operators.validation import is_invalid, with_typed_header

STATUS_VALID = "sound"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}
_DOCUMENT_WITH_CORRUPT_RECORD_SCHEMA = schemas.struct(
    schemas.DOCUMENT, _misfit=schemas.STRING
)
_NEXT_LINK_SCHEMA = schemas.struct(next=schemas.STRING)
_PAGE_SCHEMA = schemas.struct(_NEXT_LINK_SCHEMA, results=ArrayType(schemas.DOCUMENT))
_RAW_PAGE_SCHEMA = schemas.struct(results=schemas.STRING_ARRAY)

_COLON_PATTERN = r"[ \t\r\n]*+:[ \t\r\n]*+"
_QUOTED_STRING_FIELDS = [
    f'"{name}"' for name in sorted(schemas.get_string_field_names(schemas.DOCUMENT))
]

# Matches a field value that is an unquoted number with a fraction or exponent. Spark would convert
# it to a string via a double, turning 12000000.50 into 1.20000005E7, so it is quoted first.
_UNQUOTED_FLOAT_PATTERN = rf'"(?<=\w"){_COLON_PATTERN}(-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)'

# Matches the closing quote of a string field's name when its value is an object or array. Spark
# would silently coerce that value to a string too.
_NON_SCALAR_STRING_FIELD_PATTERN = (
    rf'"(?={_COLON_PATTERN}[\[{{])(?<={"|".join(_QUOTED_STRING_FIELDS)})'
)

# Both patterns above are slower than parsing the page. This cheaper prefilter anchors on colons
# and checks only field name suffixes, which lets most pages skip both.
_FIELD_SUFFIX_PATTERN = "|".join(sorted({name[-4:] for name in _QUOTED_STRING_FIELDS}))
_TYPE_MISMATCH_PREFILTER_PATTERN = rf':(?:(?=\s*+-?[0-9]++[.eE])(?<=["\s]:)|(?=\s*+[\[{{])(?s:(?<=(?:{_FIELD_SUFFIX_PATTERN}|...\s):)))'


def parse_pages(fetches: DataFrame) -> DataFrame:
    """Add ``is_object``, ``has_next`` and the ``results`` array of documents to each fetch.

    ``results`` is null unless the body is a single complete JSON object containing that array.
    Pages that match the schema are parsed once. The rest fall back to per-document parsing, which
    keeps each document's JSON in ``texts`` and returns null for documents that violate the schema.
    """
    text = col("_text")
    typed = col("_typed")
    untyped = col("_untyped")
    quoted_body = when(
        col("_suspect"), regexp_replace("body", _UNQUOTED_FLOAT_PATTERN, '":"$1"')
    )
    has_non_scalar = col("_suspect") & text.rlike(_NON_SCALAR_STRING_FIELD_PATTERN)
    return (
        fetches.withColumn(
            "_suspect", col("body").rlike(_TYPE_MISMATCH_PREFILTER_PATTERN)
        )
        .withColumn("_text", coalesce(quoted_body, "body"))
        .withColumn("_seal", md5(text))
        .withColumn(
            "_typed", when(~has_non_scalar, _parse_with_sentinels(text, _PAGE_SCHEMA))
        )
        .withColumn("_typed", _unwrap_page(typed))
        .withColumn(
            "_untyped",
            when(isnull(typed), _parse_with_sentinels(text, _NEXT_LINK_SCHEMA)),
        )
        .withColumn("_untyped", _unwrap_page(untyped))
        .withColumn("texts", when(isnotnull(untyped), _split_results(text)))
        .select(
            *fetches.columns,
            (isnotnull(typed) | isnotnull(untyped)).alias("is_object"),
            (coalesce("_typed.next", "_untyped.next", lit("")) != "").alias("has_next"),
            coalesce(
                "_typed.results", _parse_documents_individually(col("texts"))
            ).alias("results"),
            "texts",
        )
    )


def check_pages(fetches: DataFrame) -> DataFrame:
    """Parse the pages and add ``documents``, ``faulty_documents`` and a ``status``.

    The status is ``bad_json``, ``no_results``, ``bad_filing`` or ``sound``, whichever applies
    first. One invalid document fails the whole page, because pages are stored atomically.
    """
    invalid_documents = F.filter("results", lambda document: is_invalid(document))
    counts = {
        "documents": array_size("results").cast("long"),
        "faulty_documents": array_size(invalid_documents).cast("long"),
    }
    status = (
        when(~col("is_object"), "bad_json")
        .when(isnull("documents"), "no_results")
        .when(col("faulty_documents") > 0, "bad_filing")
        .otherwise(STATUS_VALID)
    )
    return parse_pages(fetches).withColumns(counts).withColumn("status", status)


def explode_pages(fetches: DataFrame) -> DataFrame:
    """Explode valid pages into typed documents; other pages get one row with a null ``position``.

    Every row includes its page's ``listing_year``, ``page_no``, ``fetch_id``, ``status`` and
    ``has_next``. Invalid pages also keep their ``body``, so a single parse serves the load, the
    quarantine and the progress markers.
    """
    is_valid = col("status") == STATUS_VALID
    checked_pages = check_pages(fetches).select(
        "fetch_id",
        col("filing_year").alias("listing_year"),
        "page_no",
        "status",
        "has_next",
        when(~is_valid, col("body")).alias("body"),
        when(is_valid, col("results")).alias("results"),
    )
    exploded = checked_pages.select(
        "*", posexplode_outer("results").alias("position", "document")
    )
    documents = exploded.select("*", "document.*").drop("results", "document")
    return with_typed_header(documents)


def get_page_documents(exploded_pages: DataFrame) -> DataFrame:
    """Return the document rows from ``explode_pages``, adding the ``arrival`` ordering key."""
    arrival = array("listing_year", "page_no", "fetch_id", "position")
    documents = exploded_pages.where(
        (col("status") == STATUS_VALID) & isnotnull("position")
    )
    return documents.withColumn("arrival", arrival)


def get_invalid_fetches(exploded_pages: DataFrame) -> DataFrame:
    """Return the invalid fetches from ``explode_pages``, with their rejection ``reason``."""
    return exploded_pages.where(col("status") != STATUS_VALID).select(
        "fetch_id",
        col("listing_year").alias("filing_year"),
        "page_no",
        "body",
        col("status").alias("reason"),
    )


def _parse_with_sentinels(text: Column, page_schema: StructType) -> Column:
    """Parse the text in an array between two sentinels, since ``from_json`` ignores trailing text.

    Each sentinel contains a hash of the text, so input that closes the array cannot forge one.
    """
    wrapper_schema = schemas.struct(
        pages=ArrayType(page_schema), _misfit=schemas.STRING
    )
    sentinel = concat(lit('{"next":"'), "_seal", lit('"}'))
    wrapped_json = concat(
        lit('{"pages":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    return from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)


def _unwrap_page(wrapper: Column) -> Column:
    """Return the wrapped page if there is exactly one and it parsed without error, else null."""
    first, page, last = (get(wrapper["pages"], index) for index in range(3))
    sentinels_match = (first["next"] == col("_seal")) & (last["next"] == col("_seal"))
    return when(sentinels_match & isnull(wrapper["_misfit"]), page)


def _split_results(text: Column) -> Column:
    """Return the raw JSON of each ``results`` element, or null if it is not a non-empty object.

    An object and a JSON-encoded string of that object parse to the same text. After masking all
    escape sequences, only the real object still contains a quote.
    """
    elements, masked_elements = (
        from_json(json, _RAW_PAGE_SCHEMA, _STRICT_JSON_OPTIONS)["results"]
        for json in (text, regexp_replace(text, r"\\.", "_"))
    )
    return zip_with(
        elements,
        masked_elements,
        lambda element, masked: when(masked.rlike(r'^\{\s*"'), element),
    )


def _parse_documents_individually(raw_documents: Column) -> Column:
    """Parse each document separately, returning null for those with type mismatches.

    String fields that contain an object or array are detected by renaming them and parsing again.
    The result changes only for fields in the schema, not for those nested in an ignored field.
    """
    renamed = transform(
        raw_documents,
        lambda json: regexp_replace(json, _NON_SCALAR_STRING_FIELD_PATTERN, '_"'),
    )

    def parse(json: Column) -> Column:
        return from_json(
            json, _DOCUMENT_WITH_CORRUPT_RECORD_SCHEMA, _STRICT_JSON_OPTIONS
        )

    def null_on_mismatch(document: Column, without_nested: Column) -> Column:
        matches_schema = isnull(document["_misfit"]) & equal_null(
            document, without_nested
        )
        return when(matches_schema, document.dropFields("_misfit"))

    return zip_with(
        transform(raw_documents, parse), transform(renamed, parse), null_on_mismatch
    )
