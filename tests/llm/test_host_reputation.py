"""Tests for URL rules and host reputation fitted from labels. All hosts are fictional."""

import numpy as np
import pytest

from secondcart.llm.host_reputation import ALLOW, BLOCK, HostReputation, UrlRule
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns
from tests.support import to_pandas, create_df

RULES = [
    UrlRule(ALLOW, "test", "/"),
    UrlRule(BLOCK, "shop.test", "/cart"),
    UrlRule(ALLOW, "eu.shop.test", "/cart/"),
    UrlRule(ALLOW, "tie.test", "/"),
    UrlRule(BLOCK, "tie.test", "/"),
]


def fit(spark, host_stats):
    rows = [
        (f"https://{host}/{n}", n < bad_count)
        for host, bad_count, page_count in host_stats
        for n in range(page_count)
    ]
    unlabelled_rows = [("https://unlabelled.test/", None)] * bool(rows)
    labels_df = create_df(
        spark, [*rows, *unlabelled_rows], "url string, is_bad boolean"
    )
    return HostReputation.fit(with_conflicting_columns(labels_df))


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        create_df(spark, enumerate(urls), "page_id long, url string")
    )


@pytest.fixture(scope="module")
def unlabelled(spark):
    return fit(spark, [])


def test_longest_matching_rule_takes_precedence(spark, unlabelled):
    cases = [
        (
            "HTTP://WWW.Shop.TEST/cart/1?x=/y#z",
            "www.shop.test",
            "/cart/1",
            "shop.test/cart",
            BLOCK,
        ),
        (
            "https://a.eu.shop.test/cart/",
            "a.eu.shop.test",
            "/cart/",
            "eu.shop.test/cart/",
            ALLOW,
        ),
        ("https://myshop.test/cart", "myshop.test", "/cart", "test/", ALLOW),
        ("https://shop.test/Cart", "shop.test", "/Cart", "test/", ALLOW),
        ("https://shop.test?to=http://x.test/", "shop.test", "", None, ALLOW),
        ("https://É.test:80/\n#/", "É.test:80", "/\n", None, ALLOW),
        *[("https://tie.test/", "tie.test", "/", "tie.test/", BLOCK)] * 2,
        (f"x://{'a.' * 50_000}test/", f"{'a.' * 50_000}test", "/", "test/", ALLOW),
        *((url, "", "", None, ALLOW) for url in (None, "", "shop.test/cart", "://")),
    ]
    actual = unlabelled.judge(
        make_pages_df(spark, [case[0] for case in cases]), RULES
    ).collect()
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(cases)]
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(expected)


def test_empty_input_without_rules_returns_no_rows(spark, unlabelled):
    assert unlabelled.judge(make_pages_df(spark, [])).collect() == []


def test_verdict_uses_labels_from_host_and_related_hosts(spark):
    good_hosts = [
        (f"h{h}.site{d}.co.uk", h % 2, 20) for d in range(12) for h in range(4)
    ]
    spam_hosts = [(f"h{h}.spam.co.uk", 19, 20) for h in range(8)]
    outlier_hosts = [
        ("rogue.site0.co.uk", 58, 60),
        ("unlucky.site1.co.uk", 1, 1),
        ("10.0.0.1", 30, 30),
    ]
    expected = {
        "h0.site0.co.uk": ALLOW,
        "new.site2.co.uk": ALLOW,
        "unlucky.site1.co.uk": ALLOW,
        "stranger.co.uk": ALLOW,
        "stranger.example": ALLOW,
        "rogue.site0.co.uk": BLOCK,
        "user@rogue.site0.co.uk.:8080": BLOCK,
        "new.spam.co.uk": BLOCK,
        "10.0.0.1": BLOCK,
    }
    pages_df = make_pages_df(spark, [f"http://{host}/" for host in expected])
    actual = to_pandas(
        fit(spark, [*good_hosts, *spam_hosts, *outlier_hosts]).judge(
            pages_df, max_bad_rate=0.25
        ),
        "host",
    )
    assert actual.verdict.to_dict() == expected
    assert actual.labelled_pages["user@rogue.site0.co.uk.:8080"] == 60
    assert (
        (0 <= actual.bad_rate_bound) & (actual.bad_rate_bound < actual.bad_rate)
    ).all()


def test_shrinkage_recovers_simulated_hierarchy(spark):
    rng = np.random.default_rng(0)
    rate_by_host = {}
    host_stats = []
    for domain_index, domain_rate in enumerate(rng.beta(0.3 * 6, 0.7 * 6, size=120)):
        for host_index, host_rate in enumerate(
            rng.beta(domain_rate * 20, (1 - domain_rate) * 20, size=8)
        ):
            host, page_count = f"h{host_index}.d{domain_index}.test", int(
                rng.integers(1, 40)
            )
            rate_by_host[host] = host_rate
            host_stats.append(
                (host, int(rng.binomial(page_count, host_rate)), page_count)
            )
    reputation = fit(spark, host_stats)
    assert reputation.strengths["site"] == pytest.approx(20, rel=0.3)
    assert reputation.strengths["domain"] == pytest.approx(6, rel=0.3)

    estimates = to_pandas(
        reputation.rate(create_df(spark, zip(rate_by_host), "host string")), "host"
    ).loc[[*rate_by_host]]
    true_rates = np.array([*rate_by_host.values()])
    observed_rates = np.array(
        [bad_count / page_count for _, bad_count, page_count in host_stats]
    )
    assert np.mean((estimates.bad_rate - true_rates) ** 2) < 0.5 * np.mean(
        (observed_rates - true_rates) ** 2
    )
    assert 0.91 < np.mean(estimates.bad_rate_bound <= true_rates) < 0.98


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "test")
