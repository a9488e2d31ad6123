import math
import random
import re
from collections import defaultdict
from statistics import fmean, median_low

import pytest
from pyspark.sql import functions as F

from bankloom.llm import classifiers, plans
from bankloom.llm.url_filters import TemplateTree, classify_urls
from bankloom.llm.word_odds import NaiveBayesWordModel, extract_main_text
from tests.llm.corpora import (
    make_dataframe,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support.frames import collect_dicts, read_raw_rows

PAGE_SCHEMA = "url string, unwanted boolean"


def index_by_url(classified_df, *columns):
    return {
        row["url"]: tuple(row[name] for name in columns)
        for row in collect_dicts(classified_df)
    }


def test_longest_matching_rule_takes_precedence(spark):
    # These URLs are synthetic test data.
    expected = {
        "http://a.NET/x?q=/y#z": ("a.net", "/x", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?q=/": ("a.net", "", None, "allow"),
        "http://internet/x": ("internet", "/x", None, "allow"),
        "http://a.net:80/x": ("a.net:80", "/x", None, "allow"),
        "https://M.Example.net/en/1": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://example.com/de/a\nb://c": (
            "example.com",
            "/de/a\nb://c",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/#/de/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://long.com" + "/ab" * 50_000: ("long.com", "/ab" * 50_000, None, "allow"),
        **dict.fromkeys(["example.net/de/", "", None], ("", "", None, "allow")),
    }
    pages_df = add_conflicting_columns(
        make_dataframe(spark, [(url, None) for url in expected] * 2, PAGE_SCHEMA),
        "host",
        "verdict",
        "segment",
    )
    classified_df = classify_urls(
        pages_df, TemplateTree.fit(pages_df, F.col("unwanted")), plans.URL_RULES
    )
    assert index_by_url(classified_df, "host", "path", "rule", "verdict") == expected
    assert classified_df.count() == 2 * len(expected) and preserves_conflicting_columns(
        collect_dicts(classified_df), "segment"
    )


def test_merges_similar_branches_and_blocks_high_purity_templates(spark):
    labelled_urls = [
        *(
            (f"http://site.com/{topic}/story-{n}", n == 0)
            for topic in ("news", "sport", "art")
            for n in range(30)
        ),
        *(
            (f"http://site.com/{topic}/print", True)
            for topic in ("news", "sport", "art")
            for _ in range(4)
        ),
        *((f"http://site.com/tag/{'t' * n}", True) for n in range(1, 13)),
        *((f"http://other.com/tag/{n}", False) for n in range(20)),
        *((f"http://junk.com/{n}", True) for n in range(20)),
        ("http://once.com/page", True),
    ]
    tree = TemplateTree.fit(
        make_dataframe(spark, labelled_urls, PAGE_SCHEMA), F.col("unwanted")
    )
    expected = {
        "http://site.com/news/story-77": ("/?/?", "allow"),
        "http://site.com/travel/anything": ("/?/?", "allow"),
        "http://site.com/travel/print": ("/?/print", "block"),
        "http://site.com/tag/unseen": ("/tag/?", "block"),
        "http://site.com/tag/a/b/c": ("/tag/?/?/?", "allow"),
        "http://other.com/tag/unseen": ("/?/?", "allow"),
        "http://junk.com/new/shape": ("/?/?", "block"),
        "http://once.com/page": ("/?", "allow"),
        "http://unknown.com": ("", "allow"),
    }
    classified_df = classify_urls(
        make_dataframe(spark, ((url, None) for url in expected), PAGE_SCHEMA), tree
    )
    assert index_by_url(classified_df, "template", "verdict") == expected
    host_prior = (27 + 4 * 48 / 155) / (114 + 4)
    assert index_by_url(classified_df, "purity")["http://site.com/tag/unseen"] == (
        pytest.approx((12 + 4 * host_prior) / 16),
    )


def reference_templates(pages, template="", depth=0):
    """Yield (url, template, label) for one host's (url, segments, label) tuples, recursing on each path segment."""
    yield from (
        (url, template, label)
        for url, segments, label in pages
        if len(segments) == depth
    )
    descendants = [page for page in pages if len(page[1]) > depth]
    labels_by_segment = defaultdict(list)
    for _, segments, label in descendants:
        labels_by_segment[segments[depth]].append(label)
    frequent_segments = {
        segment: labels
        for segment, labels in labels_by_segment.items()
        if len(labels) >= 5
    }
    rare_segment_labels = [
        label
        for segment, labels in labels_by_segment.items()
        if segment not in frequent_segments
        for label in labels
    ]
    children = defaultdict(list)
    for page in descendants:
        edge = "?"
        if (labels := frequent_segments.get(page[1][depth])) and len(labels) < len(
            descendants
        ):
            baseline_rate = (
                fmean(rare_segment_labels)
                if len(rare_segment_labels) >= 5
                else median_low(map(fmean, frequent_segments.values()))
            )
            pooled_rate = fmean(label for _, _, label in descendants)
            std_error = math.sqrt(
                pooled_rate
                * (1 - pooled_rate)
                * (1 / len(labels) + 1 / (len(descendants) - len(labels)))
            )
            edge = (
                page[1][depth]
                if std_error and abs(fmean(labels) - baseline_rate) / std_error >= 3
                else "?"
            )
        children[edge].append(page)
    for edge, child_pages in children.items():
        yield from reference_templates(child_pages, f"{template}/{edge}", depth + 1)


def test_tree_matches_reference_on_random_urls_of_varying_depth(spark):
    rng = random.Random(0)
    pages_by_host = defaultdict(list)
    for _ in range(1500):
        segment_pool = [
            *["a", "b", "ads", "", f"p{rng.randrange(99)}"] * 3,
            "".join(rng.choices("klmn", k=3)),
        ]
        host, path = f"h{int(rng.expovariate(0.8))}.com", rng.choices(
            segment_pool, k=rng.choice([0, 1, 2, 3, 9, 10])
        )
        is_unwanted = rng.random() < (
            0.95 if "ads" in path[1:2] + path[8:9] or host == "h3.com" else 0.1
        )
        pages_by_host[host].append(
            (
                "/".join([f"http://{host}", *path]),
                [re.sub(r"\d+", "#", s) for s in path],
                is_unwanted,
            )
        )
    rows = [(url, label) for pages in pages_by_host.values() for url, _, label in pages]
    expected = {}
    for pages in pages_by_host.values():
        assignments = list(reference_templates(pages))
        prior = (
            sum(label for _, _, label in pages) + 4 * fmean(label for _, label in rows)
        ) / (len(pages) + 4)
        for url, template, _ in assignments:
            labels = [
                label
                for _, page_template, label in assignments
                if page_template == template
            ]
            purity = (sum(labels) + 4 * prior) / (len(labels) + 4)
            expected[url] = (
                template,
                pytest.approx(purity),
                "block" if purity >= 0.7 else "allow",
            )
    pages = make_dataframe(spark, rows, PAGE_SCHEMA)
    classified_df = classify_urls(pages, TemplateTree.fit(pages, F.col("unwanted")))
    assert index_by_url(classified_df, "template", "purity", "verdict") == expected
    assert any(
        template.split("/")[9:] == ["ads"]
        for template, _, verdict in expected.values()
        if verdict == "block"
    )


def test_word_model_labels_pages_from_main_text(spark):
    docs_df = make_dataframe(
        spark,
        (
            (n, generate_text(n, 30, vocabulary=50) + " Turnip." * (n % 3 == 0))
            for n in range(900)
        ),
    )
    model = NaiveBayesWordModel.fit(docs_df, docs_df, F.col("doc_id") % 3 == 0)
    # These pages are synthetic test data.
    expected = {
        "<p>w1 w2</p><script>var a = '</p> turnip';</script><!-- turnip --><nav>turnip</nav>": False,
        "<div>turnip</div><article><p>w1 w2</p></article>": False,
        "<article><p>w1<b>TURNIP</b>&nbsp;w2</p></article>": True,
        "w1 turnip": True,
        "": False,
    }
    pages_df = add_conflicting_columns(
        make_dataframe(spark, zip([*expected, *expected, None]), "html string"),
        "text",
        "slot",
    )
    assert sorted(
        model.label(pages_df, "html", extract_main_text(F.col("html"))).collect()
    ) == sorted(expected.items())


def test_default_labels_are_accurate_on_held_out_documents(spark, data_dirs):
    docs_df, labels_df = (
        plans.read_table(spark, data_dirs["sf0.1"], name)
        for name in ("documents", "labels")
    )
    held_out_df = docs_df.join(labels_df.filter(classifiers.is_held_out()), "doc_id")
    predictions_df = plans.train_unwanted_word_model(spark, data_dirs["sf0.1"]).label(
        held_out_df, "doc_id", F.col("text")
    )
    positive_rate = F.expr("avg(int(is_unwanted))")
    rates_by_label = dict(
        predictions_df.join(labels_df, "doc_id")
        .groupBy(F.expr("quality = 0 OR toxic = 1"))
        .agg(positive_rate)
        .collect()
    )
    assert rates_by_label[False] < 0.02 and rates_by_label[True] > 0.5, rates_by_label


def test_empty_input_returns_no_rows(spark):
    empty_df = make_dataframe(spark, [], PAGE_SCHEMA)
    assert (
        classify_urls(
            empty_df, TemplateTree.fit(empty_df, F.col("unwanted")), plans.URL_RULES
        ).collect()
        == []
    )


def test_plan_classifies_every_page_and_rarely_blocks_without_matching_rule(
    spark, data_dirs
):
    rows = collect_dicts(plans.url_verdicts(spark, data_dirs["sf0.1"]))
    assert sorted(row["page_id"] for row in rows) == sorted(
        r["page_id"] for r in read_raw_rows(data_dirs["sf0.1"], "pages")
    )
    assert fmean(row["verdict"] == "block" for row in rows if row["rule"] is None) < 0.1
    assert all(0 < row["purity"] < 1 for row in rows)


def test_plan_blocks_urls_flagged_by_custom_labels(spark, data_dirs):
    pages_df = plans.read_table(spark, data_dirs["sf0.1"], "pages")
    top_host = (
        pages_df.groupBy(F.expr("parse_url(url, 'HOST')"))
        .count()
        .orderBy(F.desc("count"))
        .first()[0]
    )
    labelled_df = pages_df.select(
        "url", F.col("url").contains(f"//{top_host}/fr/").alias("is_unwanted")
    )
    unmatched_rows = collect_dicts(
        plans.url_verdicts(spark, data_dirs["sf0.1"], labelled_urls=labelled_df).filter(
            "rule IS NULL"
        )
    )
    assert {
        (row["host"], row["path"][:4])
        for row in unmatched_rows
        if row["verdict"] == "block"
    } == {(top_host, "/fr/")}
