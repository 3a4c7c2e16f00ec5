import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bourselake.llm import recipe, reports
from bourselake.llm.path_tree import TreeSettings, infer_templates
from bourselake.llm.url_filter import Rule, classify_urls
from tests.llm.corpora import create_test_df, generate_text
from tests.support import assert_same_rows, read_rows, tuples

PAGES_SCHEMA = {"url": pa.string(), "bad": pa.bool_()}


def shape(path, labelled_count, bad_count):
    return {"segments": path.split("/"), "labelled": labelled_count, "bad": bad_count}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 3000
    expected = [
        (
            "https://WWW.Example.ORG/en/12?x=/es/",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21#/es/", "example.org", "/en/21", "org/", "allow"),
        ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
        ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        ("http://example.org?next=http://a.com/de/", "example.org", "", None, "allow"),
        ("://com/de/\n", "com", "/de/\n", "com/de/", "block"),
        ("http://É.example.com:80/de/", "É.example.com:80", "/de/", None, "allow"),
        (f"http://example.net{deep_path}", "example.net", deep_path, None, "allow"),
        ("example.org/es/1", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = create_test_df(
        spark, PAGES_SCHEMA, [(row[0], None) for row in expected]
    ).withColumn("host", F.lit("replaced"))
    assert_same_rows(
        classify_urls(pages_df, recipe.URL_RULES).select(
            "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )


def test_unlabelled_urls_inherit_template_verdict(spark):
    site = "http://shop.example.net"
    slugs = generate_text(1, 200).split()
    labelled_rows = [
        (f"{site}/{section}/{slugs.pop()}/p{n}", True)
        for section in ("tag", "search")
        for n in range(40)
    ]
    labelled_rows += [(f"{site}/article/{n}.html", n == 0) for n in range(40)]
    labelled_rows += [(f"{site}/article/{n:08x}ab", False) for n in range(5)]
    expected = [
        (f"{site}/tag/never-seen/p900", "/(search|tag)/*/p{n}", "block"),
        (f"{site}/search/approved/p1", "/(search|tag)/*/p{n}", "allow"),
        (f"{site}/article/777.html", "/article/({id}|{n}.html)", "allow"),
        (f"{site}/article/one/of/a/kind", "/article/*/*/*/*", "allow"),
        ("http://other.example.net/tag/x/p1", "/*/*/*", "allow"),
    ]
    pages_df = create_test_df(
        spark, PAGES_SCHEMA, labelled_rows + [(url, None) for url, *_ in expected]
    )
    rules = [Rule("allow", "example.net", "/search/approved")]
    classified_df = classify_urls(pages_df, rules, F.col("bad"))
    assert_same_rows(
        classified_df.filter("bad IS NULL").select("url", "template", "verdict"),
        expected,
    )


def test_small_sections_of_large_host_are_classified_independently(spark):
    section_expr = """CASE WHEN id < 50 THEN 'de' WHEN id < 100 THEN 'it' WHEN id < 120 THEN 'fr/spam'
        WHEN id < 140 THEN 'fr/help' ELSE 'fr' END AS section"""
    pages_df = spark.range(120_000).selectExpr(
        section_expr, "concat('http://example.com/', section, '/', id) AS url"
    )
    classified_df = classify_urls(
        pages_df, recipe.URL_RULES, F.when(F.col("section") == "fr/spam", True)
    )
    expected = [("de", "block", True), ("it", "allow", False), ("fr", "allow", False)]
    expected += [("fr/spam", "allow", True), ("fr/help", "allow", False)]
    assert_same_rows(
        classified_df.selectExpr("section", "verdict", "purity >= 0.8").distinct(),
        expected,
    )


def test_distributed_template_inference_matches_local_inference(spark):
    rng = random.Random(3)
    paths = sorted(
        {"/".join(rng.choices("ghijk", k=rng.randint(1, 3))) for _ in range(150)}
    )
    shapes = [
        shape(path, *rng.choice([(0, 0), (4, 0), (4, 0), (4, 1), (4, 2), (4, 4)]))
        for path in paths
    ]
    shapes += [
        shape(f"wide/{word}", 4, 4)
        for word in sorted(set(generate_text(1, 400).split()))
        if len(word) < 8
    ][:200]
    shapes += [shape("new/g", 0, 0), {"segments": [], "labelled": 4, "bad": 1}]
    urls = ["http://example.net/" + "/".join(entry["segments"]) for entry in shapes]
    rows = [
        (url, n < entry["bad"] if entry["labelled"] else None)
        for url, entry in zip(urls, shapes)
        for n in range(4)
    ]
    expected = [
        (url, *local_result.values())
        for url, local_result in zip(urls, infer_templates(shapes, TreeSettings()))
    ]
    classified_df = classify_urls(
        create_test_df(spark, PAGES_SCHEMA, rows),
        bad=F.col("bad"),
        settings=TreeSettings(task_shapes=8),
    )
    assert_same_rows(
        classified_df.select("url", "template", "purity").distinct(), expected
    )
    assert sum(template.endswith("|+199 more)") for _, template, _ in expected) == 200


def test_branches_merge_only_when_subtrees_are_similar():
    shapes = [
        shape("a/x", 20, 20),
        shape("a/y", 20, 0),
        shape("b/x", 20, 0),
        shape("b/y", 20, 20),
    ]
    shapes += [
        shape("c/x", 9, 9),
        shape("d/x", 10, 9),
        shape("d/z", 3, 3),
        shape("e/x", 0, 0),
    ]
    templates = [
        result["template"] for result in infer_templates(shapes, TreeSettings())
    ]
    assert templates == ["/a/x", "/a/y", "/b/x", "/b/y", *["/(c|d)/(x|z)"] * 3, "/e/x"]


def test_purity_is_smoothed_for_templates_with_few_labels():
    small_sample, large_sample = (
        infer_templates([shape("a", count, count)], TreeSettings())[0]["purity"]
        for count in (2, 36)
    )
    assert (small_sample, large_sample) == pytest.approx((2.8 / 6, 36.8 / 40))


def test_empty_input_without_rules_returns_no_rows(spark):
    assert classify_urls(create_test_df(spark, PAGES_SCHEMA, [])).count() == 0


def test_report_classifies_every_page(spark, tiny_dir):
    verdicts = dict(
        tuples(reports.url_verdicts(spark, tiny_dir).select("page_id", "verdict"))
    )
    assert verdicts.keys() == {row["page_id"] for row in read_rows(tiny_dir, "pages")}
    assert set(verdicts.values()) == {"allow", "block"}
