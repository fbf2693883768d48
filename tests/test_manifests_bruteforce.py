"""The manifest and sync-plan jobs against a plain-Python reading of the
same listing pages."""

from __future__ import annotations

import urllib.parse
import xml.etree.ElementTree as ET

import pytest

from meterlake.plans import manifests

from .conftest import data_dir

PREFIX = "https://store.example.net/meterdata/"


def listed(root_dir, spark):
    rows = spark.read.parquet(f"{root_dir}/blob_pages.parquet").orderBy("page_id").collect()
    out = []
    for row in rows:
        try:
            doc = ET.fromstring(row["body"].encode("utf-8"))
        except ET.ParseError:
            continue
        for pos, blob in enumerate(doc.iter("Blob")):
            url = blob.findtext("Url")
            size = blob.findtext("Properties/Content-Length")
            md5 = blob.findtext("Properties/Content-MD5")
            out.append((row["page_id"], pos, url, size, md5))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_manifest_matches_plain_xml_reading(spark, folder):
    root = data_dir(folder)
    want = sorted(
        (page, url, int(size), md5)
        for page, _, url, size, md5 in listed(root, spark)
        if url and size and size.isdigit() and md5
    )
    got = sorted(tuple(r) for r in manifests.build_manifest(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sync_plan_matches_plain_comparison(spark, folder):
    root = data_dir(folder)
    source = {}
    for page, pos, url, size, md5 in listed(root, spark):
        if not url or not size or not size.isdigit():
            continue
        rest = url[len(PREFIX):] if url.startswith(PREFIX) else url
        path = urllib.parse.unquote(rest, encoding="utf-8")
        source[path] = (int(size), md5 or None)
    target = {r["object_path"]: (r["size"], r["md5"])
              for r in spark.read.parquet(f"{root}/mirror_objects.parquet").collect()}
    want = {}
    for path in set(source) | set(target):
        if path not in target:
            want[path] = "copy"
        elif path not in source:
            want[path] = "delete"
        else:
            want[path] = "keep" if source[path] == target[path] else "update"
    got = {r["path"]: r["action"] for r in manifests.diff_manifests(spark, root).collect()}
    assert got == want
