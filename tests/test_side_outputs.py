"""The files and tables jobs leave behind: layout, format and rerun behaviour."""

from __future__ import annotations

import glob
import os

from strata.plans import library, names, store, titles
from strata.session import output_path


def test_names_json_partitioned_and_replaced_on_rerun(spark, sf001):
    first = names.names_upper_export_job(spark, sf001).count()
    names.names_upper_export_job(spark, sf001)
    path = output_path(spark, "names", "upper_json")
    assert glob.glob(os.path.join(path, "sex=*", "year=*", "*.json"))
    assert not glob.glob(os.path.join(path, "year=*"))
    back = spark.read.json(path)
    assert back.count() == first == spark.read.parquet(os.path.join(sf001, "birth_names.parquet")).count()


def test_trusted_titles_layout_and_catalog(spark, sf001):
    df = titles.titles_trusted_job(spark, sf001)
    path = output_path(spark, "lake", "trusted", "titles")
    assert glob.glob(os.path.join(path, "run-*", "ingest_year=*", "ingest_month=*", "ingest_day=*", "*.parquet"))
    assert spark.table("trusted_titles").count() == df.count()
    people = titles.people_trusted_job(spark, sf001)
    assert glob.glob(os.path.join(output_path(spark, "lake", "trusted", "people"), "run-*", "ingest_date=*"))
    assert people.select("person_id").distinct().count() == people.count()


def test_pipe_export_is_one_file_in_rank_order(spark, sf001):
    top = library.export_top_publishers_job(spark, sf001).collect()
    files = glob.glob(os.path.join(output_path(spark, "library", "top_publishers_csv"), "*.csv"))
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "rank|publisher_id|publisher_name|book_count"
    assert [int(line.split("|")[0]) for line in lines[1:]] == [r["rank"] for r in top]


def test_masked_export_hides_names(spark, sf001):
    masked = store.customers_masked_job(spark, sf001)
    assert "customer_name" not in masked.columns
    sample = masked.where("name_sha1 IS NOT NULL").first()["name_sha1"]
    assert len(sample) == 40 and all(c in "0123456789abcdef" for c in sample)


def test_flat_pages_csv_has_bom_and_all_rows(spark, sf001):
    flat = titles.title_pages_flat_job(spark, sf001)
    path = output_path(spark, "lake", "exports", "title_pages_csv")
    parts = glob.glob(os.path.join(path, "*.csv"))
    assert parts
    first = open(sorted(parts)[0], "rb").read(3)
    assert first == "﻿".encode("utf-8")
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    assert back.count() == flat.count()
