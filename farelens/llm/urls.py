"""Classify URLs as allowed or blocked using explicit rules, falling back to empirical Bayes host reputation."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import DataFrame

from farelens.frames import aggregate, project, union_all
from farelens.llm.text import literal
from farelens.operators.joins import join_groups
from farelens.sources.scratch import keeps_only_result, materialize

# Common multi-label public suffixes. Pass the full Public Suffix List when complete coverage matters.
COMPOUND_SUFFIXES = (
    "co.uk",
    "org.uk",
    "ac.uk",
    "com.au",
    "co.nz",
    "co.jp",
    "co.in",
    "com.br",
    "com.mx",
    "com.cn",
)

# Prior strength is a pseudo-count of pages. The default applies when no parent has two labelled children.
PRIOR_STRENGTH_BOUNDS = (2.0, 200.0)
DEFAULT_PRIOR_STRENGTH = 10.0

_PARENT_LEVELS = {"site": "domain", "domain": "suffix", "suffix": "root"}


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def parse_urls(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse ``url`` into ``host``, ``path`` and ``site``, keeping ``passthrough_cols``.

    The parsed columns are empty if the URL is null or has no ``://``. ``site`` is the host without user info, port
    or trailing dot.
    """
    extract_template = (
        "coalesce(regexp_extract(string(url), '://([^/?#]*)([^?#]*)', {}), '')"
    )
    parsed_df = project(
        pages,
        *passthrough_cols,
        host=f"translate({extract_template.format(1)}, '{ascii_uppercase}', '{ascii_lowercase}')",
        path=extract_template.format(2),
    )
    return project(
        parsed_df,
        "*",
        site=r"regexp_replace(substring_index(host, '@', -1), r'\.?(:[0-9]*)?\z', '')",
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation for each row of ``pages``.

    The longest matching rule applies, with ties broken by rule order. If none matches, ``rule`` is null and the page
    is blocked when its host's bad rate exceeds ``max_bad_rate`` at the given ``confidence``. Pages without a host are
    allowed. Rows are classified independently, even if they share a ``page_id``.
    """
    parsed_df = parse_urls(pages, "page_id")
    reputations_df = host_reputations(pages, outcomes, confidence, suffixes)
    rule_cases = " ".join(
        f"WHEN endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)}) "
        f"THEN array({literal(rule.host + rule.path)}, {literal(rule.verdict)})"
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    reputation_case = (
        f"WHEN site != '' AND bad_rate_bound > {max_bad_rate} THEN array(NULL, 'block')"
    )
    classified_df = project(
        join_groups(parsed_df, reputations_df, "site", "pages", spread_by="page_id"),
        "*",
        decision=f"CASE {rule_cases} {reputation_case} ELSE array(NULL, 'allow') END",
    )
    verdict_exprs = ("decision[0] AS rule", "decision[1] AS verdict")
    return project(
        classified_df,
        "page_id",
        "host",
        "path",
        *verdict_exprs,
        "labelled_pages",
        "bad_rate",
        "bad_rate_bound",
    )


@keeps_only_result
def host_reputations(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return ``pages``, ``labelled_pages``, the posterior ``bad_rate`` and its lower bound for each ``site``.

    ``outcomes`` holds a ``url`` and its ``bad`` label; rows without a host or a label are ignored. The beta priors are
    hierarchical: a site's is centred on its registered domain's posterior, a domain's on its suffix's posterior, and
    a suffix's on the global rate. Unlabelled sites therefore inherit the reputation of related sites.
    """
    page_sites_df = project(parse_urls(pages), "site", is_page="true")
    labels_df = (
        parse_urls(outcomes, "boolean(bad) AS bad")
        .filter("site != ''")
        .select("site", "bad")
    )
    sites_df = aggregate(
        union_all([page_sites_df, labels_df]),
        "site",
        pages="count(is_page)",
        n="count(bad)",
        k="count_if(bad)",
    )
    level_df = materialize(_with_domain_hierarchy(sites_df, suffixes))

    levels = []
    for child_col, parent_col in _PARENT_LEVELS.items():
        strength = _estimate_prior_strength(level_df, parent_col)
        levels.append((level_df, child_col, parent_col, strength))
        level_df = materialize(_roll_up_to_parent(level_df, parent_col, strength))

    posterior_df = project(level_df, "*", alpha="k + 0.5D", beta="n - k + 0.5D")
    for level_df, child_col, parent_col, strength in reversed(levels):
        # Uncertainty in the parent's rate weakens the prior for its children.
        prior_scale = f"{strength}D / ({strength + 1}D + alpha + beta)"
        priors_df = project(
            posterior_df,
            parent_col,
            siblings="children",
            bad=f"alpha * {prior_scale}",
            good=f"beta * {prior_scale}",
        )
        posterior_df = project(
            join_groups(
                level_df, priors_df, parent_col, "siblings", spread_by=child_col
            ),
            *level_df.columns,
            alpha="k + bad",
            beta="greatest(n - k, 0) + good",
        )
    # The log-odds of a beta variable are roughly normal. The mean and variance use digamma and trigamma expansions.
    mean = "ln(alpha / beta) - 0.5 / alpha + 0.5 / beta"
    variance = "1 / alpha + 1 / beta + 0.5 / pow(alpha, 2) + 0.5 / pow(beta, 2)"
    log_odds_lower_bound = (
        f"{mean} - {NormalDist().inv_cdf(confidence)}D * sqrt({variance})"
    )
    return project(
        posterior_df,
        "site",
        "pages",
        labelled_pages="n",
        bad_rate="alpha / (alpha + beta)",
        bad_rate_bound=f"1 / (1 + exp(-({log_odds_lower_bound})))",
    )


def _with_domain_hierarchy(sites_df: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add ``domain``, ``suffix`` and ``root`` columns. An IP address is its own domain, with an empty suffix."""
    suffix_literals = ", ".join(map(literal, suffixes))
    depths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    depth_exprs = "".join(
        f"if(substring_index(site, '.', -{depth}) IN ({suffix_literals}), {depth}, NULL), "
        for depth in depths
    )
    is_hostname = r"site NOT RLIKE r'^(\[.*|[0-9.]*)\z'"
    return project(
        sites_df,
        "*",
        domain=f"if({is_hostname}, substring_index(site, '.', -1 - coalesce({depth_exprs}1)), site)",
        suffix=f"if({is_hostname}, substring_index(site, '.', -coalesce({depth_exprs}1)), '')",
        root="''",
    )


def _estimate_prior_strength(children_df: DataFrame, parent_col: str) -> float:
    """Estimate the prior strength, as a pseudo-count of pages, from the overdispersion of rates within each parent.

    Children are weighted equally so that one large host cannot dominate. One standard error is added to the excess
    variance so that a small sample cannot produce a strong prior by chance.
    """
    parent_stats_df = aggregate(
        children_df.filter("n > 0"),
        parent_col,
        scatter="count(*) * var_pop(k / n)",
        widest="(count(*) - 1) * avg(k / n) * (1 - avg(k / n))",
        chance="avg(1 / n)",
        freedom="count(*) - 1",
    )
    excess_variance, scale = aggregate(
        parent_stats_df.filter("freedom > 0"),
        excess="greatest(sum(scatter - widest * chance), 0) + sqrt(sum(2 * pow(widest * chance, 2) / freedom))",
        scale="sum(widest * (1 - chance))",
    ).first()
    if scale is None or scale < 1e-9:
        return DEFAULT_PRIOR_STRENGTH
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    return min(max(scale / excess_variance - 1, min_strength), max_strength)


def _roll_up_to_parent(
    children_df: DataFrame, parent_col: str, strength: float
) -> DataFrame:
    """Aggregate discounted label counts to the parent level.

    Pages within a child are correlated, so its effective sample size is capped at about the prior strength.
    """
    ancestor_cols = list(_PARENT_LEVELS.values())
    discount = f"{strength + 1}D / ({strength}D + n)"
    return aggregate(
        children_df,
        *ancestor_cols[ancestor_cols.index(parent_col) :],
        children="count(*)",
        n=f"sum(n * {discount})",
        k=f"sum(k * {discount})",
    )
