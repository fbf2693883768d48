"""Transfer manifests and mirror sync plans from storage listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import manifests
from meterlake.sinks.tables import write_text_with_header
from meterlake.sources.tables import read_table


def build_manifest(spark: SparkSession, root: str) -> DataFrame:
    """url, size and MD5 of every listed object that has all three."""
    return manifests.build_manifest(read_table(spark, root, "blob_pages"))


def export_manifest(manifest: DataFrame, target: str) -> None:
    """Write the manifest: the banner line, then ``url<TAB>size<TAB>md5``."""
    write_text_with_header(manifests.manifest_lines(manifest), target, manifests.MANIFEST_BANNER)


def diff_manifests(spark: SparkSession, root: str,
                   url_prefix: str = manifests.DEFAULT_URL_PREFIX) -> DataFrame:
    """Copy, update, delete or keep, for every path in the listing or mirror."""
    source = manifests.source_objects(read_table(spark, root, "blob_pages"), url_prefix)
    return manifests.diff_manifests(source, read_table(spark, root, "mirror_objects"))
