"""Tests for URL rules and host reputation. All URLs are synthetic."""

from random import Random

import pytest

from farelens.llm import queries
from farelens.llm.urls import host_reputations, classify_urls
from tests.building import values


def pages(spark, urls):
    return spark.createDataFrame(
        [(*page, "clash", 0) for page in enumerate(urls)],
        "page_id int, url string, host string, n int",
    )


def create_url_labels_df(spark, counts_by_host: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n_total) in counts_by_host.items()
        for i in range(n_total)
    ]
    return spark.createDataFrame(
        [*rows, (None, True), ("http://a.test/", None)], "url string, bad boolean"
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://a.com/x?y#z": ("a.com", "/x", "com/", "allow"),
        "https://Blog.EXAMPLE.com/en/1": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "x://net/es/?to=http://a.com/": ("net", "/es/", "net/es/", "block"),
        "http://É.net/FR/\n": ("É.net", "/FR/\n", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://a.com#/en/": ("a.com", "", None, "allow"),
        "a.com/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = classify_urls(
        pages(spark, expected), create_url_labels_df(spark, {}), queries.URL_RULES
    )
    assert [
        row[1:]
        for row in values(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    ] == list(expected.values())


@pytest.mark.parametrize(
    ("evidence", "blocked", "allowed"),
    [
        (
            {f"host{i}.farm.co.uk": (19, 20) for i in range(8)},
            ["host0.farm.co.uk", "new.farm.co.uk"],
            ["m.good1.co.uk", "new.other.co.uk", "192.0.2.1"],
        ),
        (
            {"unlucky.good1.co.uk": (1, 1), "hacked.good2.co.uk": (290, 300)},
            ["hacked.good2.co.uk", "me@HACKED.good2.co.uk.:8080"],
            ["unlucky.good1.co.uk", "new.good2.co.uk", "m.good2.co.uk"],
        ),
    ],
    ids=["a bad domain", "a bad host"],
)
def test_blocks_hosts_only_with_sufficient_evidence(spark, evidence, blocked, allowed):
    baseline_counts = {
        f"{host}.good{domain}.co.uk": (domain % 3 + len(host), 30)
        for host in ("m", "shop")
        for domain in range(20)
    }
    verdicts_df = classify_urls(
        pages(spark, [f"http://{host}/" for host in blocked + allowed]),
        create_url_labels_df(spark, baseline_counts | evidence),
    )
    assert values(verdicts_df, "page_id", "verdict") == list(
        enumerate(["block"] * len(blocked) + ["allow"] * len(allowed))
    )


def test_shrinkage_estimates_have_lower_error_than_observed_rates(spark):
    rng, true_rates = Random(1), {}
    for domain in range(40):
        domain_mean = rng.betavariate(2, 5)
        true_rates |= {
            f"h{host}.d{domain}.test": rng.betavariate(
                30 * domain_mean, 30 * (1 - domain_mean)
            )
            for host in range(8)
        }
    counts_by_host = {
        host: (sum(rng.random() < rate for _ in range(6)), 6)
        for host, rate in true_rates.items()
    }
    reputations = (
        host_reputations(pages(spark, []), create_url_labels_df(spark, counts_by_host))
        .filter("labelled_pages > 0")
        .collect()
    )
    shrinkage_squared_error = sum(
        (row.bad_rate - true_rates[row.site]) ** 2 for row in reputations
    )
    assert shrinkage_squared_error < 0.5 * sum(
        (n_bad / n_total - true_rates[host]) ** 2
        for host, (n_bad, n_total) in counts_by_host.items()
    )
    assert sum(
        row.bad_rate_bound <= true_rates[row.site] for row in reputations
    ) > 0.85 * len(true_rates)


def test_classifies_every_stored_page_and_handles_empty_input(spark, corpus_dir):
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    assert values(verdicts_df, "page_id") == values(
        spark.read.parquet(f"{corpus_dir}/pages.parquet"), "page_id"
    )
    assert (
        set(values(verdicts_df, "verdict")) == {"allow", "block"}
        and max(values(verdicts_df, "labelled_pages")) > 0
    )
    assert (
        values(
            classify_urls(pages(spark, []), create_url_labels_df(spark, {}).limit(0))
        )
        == []
    )
