"""Allow or block URLs using explicit rules, falling back to host reputation."""

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from comeback.functions.sql import double, text
from comeback.llm.host_reputation import (
    COMPOUND_SUFFIXES,
    compute_host_reputation,
    credible_lower_bound,
)
from comeback.operators.frames import select_columns
from comeback.operators.joins import join_lookup_salted, fits_broadcast
from comeback.sources.workspace import scratch_scope

_URL_PART_SQL = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})"
_HOST_SQL = f"translate({_URL_PART_SQL.format(1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_PATH_SQL = _URL_PART_SQL.format(2)

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "bad_share", "bad_share_bound")

# Keywords that indicate gambling, drug, adult and link-farm pages.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "jackpot",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
MAX_SYMBOL_RATIO = 0.1

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}.")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/de/``."""
        return self.host + self.path

    @property
    def fits(self) -> str:
        """The SQL predicate on ``host`` and ``path`` that is true when the rule matches."""
        host_predicate = f"endswith(concat('.', host), {text('.' + self.host)})"
        return f"{host_predicate} AND startswith(path, {text(self.path)})"


def label_pages(
    pages_df: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return ``url`` and a heuristic ``bad`` label from ``html``, for crawls without human labels.

    A page is bad if its visible text contains a spam word or is more than 10% symbols. The label is
    noisy for individual pages, so it is only used to compute host reputation. It is null for pages
    with no visible text.
    """
    spam_pattern = text(
        r"\b(?:" + "|".join(rf"\Q{word}\E" for word in spam_words) + r")\b"
    )
    visible_text_df = pages_df.selectExpr(
        "url", f"lower(regexp_replace(html, {text(_MARKUP_PATTERN)}, ' ')) AS shown"
    )
    has_spam = f"shown RLIKE {spam_pattern}" if spam_words else "false"
    exceeds_symbol_ratio = f"regexp_count(shown, '[#$%&*|!^~]') > {double(MAX_SYMBOL_RATIO)} * length(shown)"
    is_bad = rf"IF(shown RLIKE r'\S', {has_spam} OR {exceeds_symbol_ratio}, NULL)"
    return visible_text_df.selectExpr("url", f"{is_bad} AS bad")


def classify_urls(
    pages_df: DataFrame,
    labels_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and a ``verdict`` to rows with ``page_id`` and ``url``.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is
    blocked when its host's share of bad pages exceeds ``max_bad_share`` at the given
    ``confidence``. The posterior mean of that share is added as ``bad_share``, and its lower bound
    as ``bad_share_bound``.

    ``labels_df`` holds ``url`` and a boolean ``bad`` for any set of pages; null means unlabelled,
    and rows are not deduplicated. A URL that is null or lacks ``://`` gets an empty host and path,
    and the empty host is scored like any other. Each input row is returned exactly once.
    """
    parsed_df = pages_df.drop(*_OUTPUT_COLUMNS).selectExpr(
        "*", f"{_HOST_SQL} AS host", f"{_PATH_SQL} AS path"
    )
    host_labels_df = labels_df.selectExpr(f"{_HOST_SQL} AS host", "bad").unionByName(
        parsed_df.selectExpr("host", "CAST(NULL AS BOOLEAN) AS bad")
    )
    with scratch_scope() as scratch:
        bad_shares_df = compute_host_reputation(host_labels_df, suffixes).selectExpr(
            "host",
            "alpha / (alpha + beta) AS bad_share",
            f"{credible_lower_bound('alpha', 'beta', NormalDist().inv_cdf(confidence))} AS bad_share_bound",
        )
        reputation_df = scratch.result(bad_shares_df, "host-reputation")

    if fits_broadcast(reputation_df, "64 + octet_length(host)"):
        scored_df = parsed_df.join(reputation_df.hint("broadcast"), "host", "left")
    else:
        scored_df = join_lookup_salted(
            parsed_df, reputation_df, ["host"], spread_by="page_id"
        )

    rule_sql = "CAST(NULL AS STRING)"
    verdict_sql = f"IF(bad_share_bound > {double(max_bad_share)}, 'block', 'allow')"
    if rules:
        ranked_rules = sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
        name_cases = " ".join(
            f"WHEN {rule.fits} THEN {text(rule.name)}" for rule in ranked_rules
        )
        verdict_cases = " ".join(
            f"WHEN {rule.fits} THEN {text(rule.verdict)}" for rule in ranked_rules
        )
        rule_sql = f"CASE {name_cases} END"
        verdict_sql = f"CASE {verdict_cases} ELSE {verdict_sql} END"
    classified_df = scored_df.withColumns(
        {"rule": expr(rule_sql), "verdict": expr(verdict_sql)}
    )
    return select_columns(
        classified_df, [*pages_df.drop(*_OUTPUT_COLUMNS).columns, *_OUTPUT_COLUMNS]
    )
