"""Empirical Bayes host reputation, estimated from labelled pages.

A host's bad-page rate has a beta prior centred on its registered domain's rate. In turn, the
domain's prior is centred on its suffix's rate, and the suffix's on the global rate. The strength of
each prior is estimated from the data by the method of moments. Hosts with few labels therefore
shrink toward their domain's rate, while hosts with many stay close to their observed rate.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from comeback.functions.sql import array, double, text
from comeback.operators.frames import aggregate
from comeback.operators.joins import join_lookup_salted
from comeback.sources.workspace import materialize

# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "edu.au",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

# Prior strength as a pseudo-count of pages: minimum, maximum, and fallback for insufficient data.
WEAKEST_PRIOR = 1.0
STRONGEST_PRIOR = 1000.0
DEFAULT_PRIOR = 2.0

# Maps each hierarchy level to its ancestors, in bottom-up order.
_PARENT_LEVELS = {"host": ("domain", "suffix"), "domain": ("suffix",), "suffix": ()}


def add_domain_columns(
    hosts: DataFrame, suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Add the registered ``domain`` and the public ``suffix`` of ``host``.

    User info, ports and trailing dots are ignored. An IP address or single-label hostname is its
    own domain and has an empty suffix.
    """
    max_labels = max((suffix.count(".") + 1 for suffix in suffixes), default=1)
    suffix_array = f"CAST({array(map(text, suffixes))} AS ARRAY<STRING>)"
    suffix_labels = "1"
    for num_labels in range(2, max_labels + 1):
        candidate = f"substring_index(site, '.', -{num_labels})"
        is_known_suffix = (
            f"{candidate} <> site AND array_contains({suffix_array}, {candidate})"
        )
        suffix_labels = f"IF({is_known_suffix}, {num_labels}, {suffix_labels})"
    has_no_suffix = r"site RLIKE r'^(\[.*|[0-9.]*|[^.]*)$'"
    sites = hosts.selectExpr(
        "*", r"regexp_replace(host, r'^.*@|\.?(:[0-9]*)?$', '') AS site"
    )
    return sites.selectExpr(
        *hosts.columns,
        f"IF({has_no_suffix}, site, substring_index(site, '.', -1 - {suffix_labels})) AS domain",
        f"IF({has_no_suffix}, '', substring_index(site, '.', -{suffix_labels})) AS suffix",
    )


def estimate_prior_strength(groups: DataFrame, parent_cols: tuple[str, ...]) -> float:
    """Estimate the prior strength, in pages, from the variance between sibling groups.

    ``groups`` has ``pages`` and ``bad`` columns. Uses the ANOVA estimator of the beta-binomial
    intraclass correlation ``1 / (strength + 1)``, pooled over all parent groups.
    """
    parent_aggs = {
        "members": "count(*)",
        "pages": "sum(pages)",
        "between": "sum(bad * bad / pages) - pow(sum(bad), 2) / sum(pages)",
        "within": "sum(bad - bad * bad / pages)",
        "size": "sum(pages) - sum(pages * pages) / sum(pages)",
    }
    parent_stats = aggregate(groups.filter("pages > 0"), parent_cols, parent_aggs)
    total_aggs = {name: f"coalesce(sum(`{name}`), 0)" for name in parent_aggs} | {
        "families": "count(*)"
    }
    totals = aggregate(parent_stats, [], total_aggs).first()
    dof_between = totals.members - totals.families
    dof_within = totals.pages - totals.members
    if dof_between < 1 or dof_within < 1:
        return DEFAULT_PRIOR
    var_within = totals.within / dof_within
    var_between = (totals.between / dof_between - var_within) / (
        totals.size / dof_between
    )
    if var_between <= 0:
        return STRONGEST_PRIOR
    return min(max(var_within / var_between, WEAKEST_PRIOR), STRONGEST_PRIOR)


def compute_host_reputation(
    outcomes: DataFrame, suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Compute the posterior Beta(``alpha``, ``beta``) of each host's bad-page rate.

    ``outcomes`` has a non-null ``host`` and a boolean ``bad`` that is null for unlabelled pages.
    A host without labels gets its domain's prior. If there are no labels at all, the mean is 0.5.
    """
    counts = {
        "pages": "CAST(count(bad) AS DOUBLE)",
        "bad": "CAST(count_if(bad) AS DOUBLE)",
    }
    level_counts = add_domain_columns(aggregate(outcomes, ["host"], counts), suffixes)

    levels = []
    for level, parent_cols in _PARENT_LEVELS.items():
        groups = materialize(level_counts, f"{level}-outcomes")
        strength = double(estimate_prior_strength(groups, parent_cols))
        levels.append((level, parent_cols, groups, strength))
        # Pages within a group are correlated, so the effective sample size passed to the parent is
        # at most strength + 1. This prevents a very large host from dominating its domain.
        discount = f"({strength} + 1) / ({strength} + pages)"
        level_counts = aggregate(
            groups, parent_cols, {name: f"sum({name} * {discount})" for name in counts}
        )

    global_mean = level_counts.selectExpr(
        "coalesce((bad + 0.5D) / (pages + 1), 0.5D)"
    ).first()[0]
    parent_means = None
    for level, parent_cols, groups, strength in reversed(levels):
        if parent_means is None:
            with_prior = groups.selectExpr("*", f"{double(global_mean)} AS prior")
        else:
            with_prior = join_lookup_salted(
                groups, parent_means, parent_cols, spread_by=level
            )
        posterior = with_prior.selectExpr(
            level,
            *parent_cols,
            "pages",
            f"{strength} * prior + bad AS alpha",
            f"{strength} * (1 - prior) + (pages - bad) AS beta",
        )
        parent_means = posterior.selectExpr(
            level, *parent_cols, "alpha / (alpha + beta) AS prior"
        )
    return posterior.selectExpr(
        "host",
        "domain",
        "suffix",
        "CAST(pages AS BIGINT) AS labelled_pages",
        "alpha",
        "beta",
    )


def credible_lower_bound(alpha: str, beta: str, z: float) -> str:
    """Return SQL for a lower credible bound of Beta(alpha, beta) at ``z`` standard deviations.

    The Wilson interval evaluates the standard deviation at the bound itself, which accounts for
    the skew near 0 and 1.
    """
    mean = f"{alpha} / ({alpha} + {beta})"
    z2_over_n = f"{double(z * z)} / ({alpha} + {beta} + 1)"
    margin = f"sqrt({z2_over_n} * ({mean} * (1 - {mean}) + {z2_over_n} / 4))"
    return f"greatest(({mean} + {z2_over_n} / 2 - {margin}) / (1 + {z2_over_n}), 0D)"
