"""Tests for URL rules and host reputation. All hosts and pages are synthetic."""

import numpy as np
import pytest

from comeback.llm.host_reputation import (
    credible_lower_bound,
    estimate_prior_strength,
    add_domain_columns,
)
from comeback.llm.jobs import URL_RULES
from comeback.llm.url_filter import UrlRule, classify_urls, label_pages
from comeback.operators.frames import create_small_table
from tests.llm.support import NO_BROADCAST_CONF, collect_by_id, add_passthrough_columns

URL_LABELS_SCHEMA = "url string, bad boolean"

URL_RULE_CASES = {
    "http://a.NET/x?y#z": ("a.net", "/x", "net/", "block"),
    "https://m.Example.net/en/1": (
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "https://notexample.net/en/1": ("notexample.net", "/en/1", "net/", "block"),
    "https://example.com/de/?q=/x": ("example.com", "/de/", "example.com/de/", "block"),
    "https://example.com/DE/": ("example.com", "/DE/", None, "allow"),
    "x://É.org/fr/a://b\nc": ("É.org", "/fr/a://b\nc", "org/fr/", "allow"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?/x": ("a.net", "", None, "allow"),
    "http://planet/x": ("planet", "/x", None, "allow"),
    "a.net/x": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://b.net/" + "x" * 200_000: ("b.net", "/" + "x" * 200_000, "net/", "block"),
}


def pages(spark, urls):
    return create_small_table(spark, enumerate(urls), "page_id long, url string")


def test_applies_longest_matching_rule_and_preserves_other_columns(spark):
    pages_df = add_passthrough_columns(
        pages(spark, URL_RULE_CASES), "host", "verdict", "salt", "bad", "alpha"
    )
    rows = classify_urls(
        pages_df.union(pages_df),
        create_small_table(spark, [], URL_LABELS_SCHEMA),
        URL_RULES,
    ).collect()
    assert len(rows) == 2 * len(URL_RULE_CASES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == URL_RULE_CASES
    assert {(row.salt, row.bad, row.bad_share) for row in rows} == {
        ("salt", "bad", 0.5)
    }


def test_hosts_with_few_labels_shrink_toward_domain_prior(spark, session_settings):
    labels = []
    for host in range(6):
        labels += [(f"http://h{host}.shady.com/", page > 0) for page in range(20)]
        labels += [(f"http://h{host}.decent.com/", page == 0) for page in range(20)]
    labels += [("http://unlucky.decent.com/", True), ("http://lucky.shady.com/", False)]
    labels += [("http://hacked.decent.com/", True)] * 30 + [
        ("http://new.decent.com/", None)
    ]
    expected = {
        "new.shady.com": "block",
        "h0.shady.com": "block",
        "hacked.decent.com": "block",
        "unlucky.decent.com": "allow",
        "new.decent.com": "allow",
        "unheard.org": "allow",
    }
    pages_df = pages(
        spark, [f"http://{host}/" for host in [*expected, "lucky.shady.com"]]
    )
    with session_settings(NO_BROADCAST_CONF):
        classified_df = classify_urls(
            pages_df,
            create_small_table(spark, labels, URL_LABELS_SCHEMA),
            confidence=0.8,
        )
        rows = collect_by_id(classified_df, "host")
    assert {host: rows[host].verdict for host in expected} == expected
    assert 0 < rows["lucky.shady.com"].bad_share < rows["new.shady.com"].bad_share
    assert rows["new.decent.com"].bad_share < rows["unlucky.decent.com"].bad_share < 1


def test_recovers_prior_strength_from_beta_binomial_samples(spark):
    rng = np.random.default_rng(0)
    page_counts = rng.integers(5, 60, 3000)
    means = np.repeat([0.1, 0.5, 0.8], 1000)
    bad_counts = rng.binomial(page_counts, rng.beta(20 * means, 20 * (1 - means)))
    rows = zip(means.tolist(), page_counts.tolist(), bad_counts.tolist())
    groups_df = create_small_table(
        spark, rows, "domain double, pages double, bad double"
    )
    assert estimate_prior_strength(groups_df, ("domain",)) == pytest.approx(
        20, rel=0.15
    )


@pytest.mark.parametrize("alpha, beta", [(3, 3), (10, 2), (2, 30), (400, 100)])
def test_credible_lower_bound_approximates_posterior_quantile(spark, alpha, beta):
    (bound,) = spark.sql(
        f"SELECT {credible_lower_bound(f'{alpha}D', f'{beta}D', 1.645)}"
    ).first()
    samples = np.random.default_rng(0).beta(alpha, beta, 200_000)
    assert 0.03 < (samples < bound).mean() < 0.15


def test_extracts_domain_and_suffix_from_host(spark):
    expected = {
        "a.b.example.com": ("example.com", "com"),
        "www.shop.co.uk": ("shop.co.uk", "co.uk"),
        "co.uk": ("co.uk", "uk"),
        "me@example.org.:8080": ("example.org", "org"),
        "10.0.0.1": ("10.0.0.1", ""),
        "localhost": ("localhost", ""),
        "": ("", ""),
    }
    hosts_df = add_domain_columns(
        create_small_table(spark, zip(expected), "host string")
    )
    assert {host: tuple(rest) for host, *rest in hosts_df.collect()} == expected


def test_pages_are_labelled_by_visible_text(spark):
    expected = {
        "<p>A quiet walk by the river.</p><script>casino('</p>')</script><!-- xxx -->": False,
        "<b>Best CASINO</b> in town": True,
        "buy$$$ now### please%%%": True,
        "<html> </html>": None,
        None: None,
    }
    pages_df = create_small_table(
        spark, zip(expected, expected), "url string, html string"
    )
    assert dict(label_pages(pages_df).collect()) == expected


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "net")
