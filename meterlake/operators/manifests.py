"""Storage listings: transfer manifests and mirror sync plans.

A listing page is an XML ``EnumerationResults`` document with one ``Blob``
element per object (``Url``, ``Properties/Content-Length``,
``Properties/Content-MD5``).  Pages are parsed with ``from_xml``; a page
that is not well-formed, or has more than this element, gives nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A page inside an element of our own: all its root elements, and the text between them.
LISTING_SCHEMA = (
    "EnumerationResults ARRAY<STRUCT<Blobs: STRUCT<Blob: ARRAY<STRUCT<Name: STRING, Url: STRING, "
    "Properties: STRUCT<`Content-Length`: STRING, `Content-MD5`: STRING>>>>>>, others ARRAY<STRING>, between STRING"
)
# Keep values exactly as listed: no trimming of surrounding blanks.
_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "wildcardColName": "others", "valueTag": "between"}
_XML_DECLARATION = "\\A\ufeff?<\\?xml\\s[^>]*\\?>"
DEFAULT_URL_PREFIX = "https://store.example.net/meterdata/"
MANIFEST_BANNER = "TsvHttpData-1.0"


def listed_blobs(pages: DataFrame) -> DataFrame:
    """Every ``Blob`` of every page: ``page_id``, ``pos`` (position on its
    page), ``url``, ``size_text`` and ``md5`` (XML entities decoded)."""
    # The parser reads the first element only, so the whole page becomes one.
    one = F.concat(F.lit("<listing-page>"), F.regexp_replace("body", _XML_DECLARATION, ""), F.lit("</listing-page>"))
    parsed = pages.select("page_id", F.from_xml(one, LISTING_SCHEMA, _XML_OPTIONS).alias("_p"))
    single = parsed.where(
        (F.size("_p.EnumerationResults") == 1) & F.col("_p.others").isNull()
        & (F.trim(F.translate(F.coalesce("_p.between", F.lit("")), "\t\r\n", "   ")) == ""))
    blobs = single.select("page_id", F.posexplode(F.col("_p.EnumerationResults")[0]["Blobs"]["Blob"]).alias("pos", "_b"))
    return blobs.select(
        "page_id", "pos",
        F.col("_b.Url").alias("url"),
        F.col("_b.Properties.`Content-Length`").alias("size_text"),
        F.col("_b.Properties.`Content-MD5`").alias("md5"),
    )


def _size(size_text) -> F.Column:
    return F.when(size_text.rlike("^[0-9]+\\z"), size_text.try_cast("long"))


def build_manifest(pages: DataFrame) -> DataFrame:
    """``page_id, url, size, md5`` of every listed object that has all three,
    none empty; repeated listings are kept."""
    blobs = listed_blobs(pages).withColumn("size", _size(F.col("size_text")))
    return blobs.where(
        F.col("url").isNotNull() & (F.col("url") != "")
        & F.col("size").isNotNull()
        & F.col("md5").isNotNull() & (F.col("md5") != "")
    ).select("page_id", "url", "size", "md5")


def manifest_lines(manifest: DataFrame) -> DataFrame:
    """Manifest rows as ``url<TAB>size<TAB>md5`` lines."""
    return manifest.select(F.concat_ws("\t", "url", F.col("size").cast("string"), "md5").alias("line"))


def url_path(url, prefix: str = DEFAULT_URL_PREFIX) -> F.Column:
    """The object path of a URL: the text after ``prefix``, percent-decoded
    as UTF-8 (a literal ``+`` stays a plus sign).  Text with a malformed percent
    sequence stays as it is."""
    rest = F.when(url.startswith(prefix), F.substring(url, len(prefix) + 1, 1 << 30)).otherwise(url)
    return F.coalesce(F.try_url_decode(F.replace(rest, F.lit("+"), F.lit("%2B"))), rest)


def source_objects(pages: DataFrame, prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    """One row per object path in the listing: ``path, size, md5``; an empty
    MD5 is null.  A path listed more than once keeps its latest listing."""
    blobs = listed_blobs(pages).withColumn("size", _size(F.col("size_text")))
    blobs = blobs.where((F.col("url") != "") & F.col("size").isNotNull()).select(
        url_path(F.col("url"), prefix).alias("path"), "size",
        F.when(F.col("md5") != "", F.col("md5")).alias("md5"), "page_id", "pos",
    )
    latest = blobs.groupBy("path").agg(
        F.max_by(F.struct("size", "md5"), F.struct("page_id", "pos")).alias("_o")
    )
    return latest.select("path", "_o.size", "_o.md5")


def diff_manifests(source: DataFrame, target: DataFrame) -> DataFrame:
    """Sync plan for every path in either side: ``copy`` (source only),
    ``delete`` (target only), ``keep`` (same size and MD5, two nulls equal)
    or ``update``."""
    s = source.select(F.col("path").alias("_sp"), F.col("size").alias("source_size"),
                      F.col("md5").alias("source_md5"))
    t = target.select(F.col("object_path").alias("_tp"), F.col("size").alias("target_size"),
                      F.col("md5").alias("target_md5"))
    joined = s.join(t, s["_sp"] == t["_tp"], "full_outer")
    action = (
        F.when(F.col("_tp").isNull(), F.lit("copy"))
        .when(F.col("_sp").isNull(), F.lit("delete"))
        .when((F.col("source_size") == F.col("target_size"))
              & F.col("source_md5").eqNullSafe(F.col("target_md5")), F.lit("keep"))
        .otherwise(F.lit("update"))
    )
    return joined.select(
        F.coalesce("_sp", "_tp").alias("path"), action.alias("action"),
        "source_size", "target_size", "source_md5", "target_md5",
    )
