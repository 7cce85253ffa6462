"""Traffic-channel definitions over a session's source, campaign and referrer.

Reports in this library use several channel definitions that disagree on
purpose (paid traffic by source or by campaign, direct by source or by
campaign), so each definition is kept as data and passed to the operators.
Text is compared exactly: 'Nonbrand' and 'nonbrand ' are not 'nonbrand'.

A definition is an ordered list of ``(label, condition)`` pairs, the condition
written as a Spark SQL boolean expression over ``utm_source``,
``utm_campaign`` and ``http_referer``. Applied with :func:`first_match` the
first true condition names the channel; applied with :func:`independent`
every condition is its own indicator, so one session can count under several
labels. Conditions become Catalyst expressions, so classification runs inside
generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Referrers of the two search engines the shop buys ads from.
GSEARCH_REFERRER = "https://www.gsearch.example"
BSEARCH_REFERRER = "https://www.bsearch.example"
SEARCH_REFERRERS = (GSEARCH_REFERRER, BSEARCH_REFERRER)
_SEARCH_REFERRER_LIST = f"('{GSEARCH_REFERRER}', '{BSEARCH_REFERRER}')"

Rules = Sequence[tuple[str, str]]

# Paid search by source and campaign; organic and direct by missing source.
PAID_BY_SOURCE_AND_CAMPAIGN: Rules = [
    ("gsearch_nonbrand", "utm_source = 'gsearch' AND utm_campaign = 'nonbrand'"),
    ("bsearch_nonbrand", "utm_source = 'bsearch' AND utm_campaign = 'nonbrand'"),
    ("brand_search", "utm_campaign = 'brand'"),
    ("organic_search", "utm_source IS NULL AND http_referer IS NOT NULL"),
    ("direct_type_in", "utm_source IS NULL AND http_referer IS NULL"),
]

# The same five channels with everything else collected as 'other'.
PAID_BY_SOURCE_AND_CAMPAIGN_WITH_OTHER: Rules = [
    *PAID_BY_SOURCE_AND_CAMPAIGN,
    ("other", "TRUE"),
]

# Paid search by source alone.
PAID_BY_SOURCE: Rules = [
    ("gsearch_paid", "utm_source = 'gsearch'"),
    ("bsearch_paid", "utm_source = 'bsearch'"),
    ("organic_search", "utm_source IS NULL AND http_referer IS NOT NULL"),
    ("direct_type_in", "utm_source IS NULL AND http_referer IS NULL"),
]

# Paid traffic by campaign; direct and organic by missing campaign.
BY_CAMPAIGN: Rules = [
    ("nonbrand", "utm_campaign = 'nonbrand'"),
    ("brand", "utm_campaign = 'brand'"),
    ("direct", "utm_campaign IS NULL AND http_referer IS NULL"),
    ("organic", "utm_campaign IS NULL AND http_referer IS NOT NULL"),
]

# Referrer groups: no referrer first, whatever the source.
BY_REFERRER: Rules = [
    ("direct type in", "http_referer IS NULL"),
    ("gsearch_organic", f"http_referer = '{GSEARCH_REFERRER}' AND utm_source IS NULL"),
    ("bsearch_organic", f"http_referer = '{BSEARCH_REFERRER}' AND utm_source IS NULL"),
    ("other", "TRUE"),
]

# Organic search first, then paid by campaign, then direct; others unclassified.
ORGANIC_FIRST: Rules = [
    ("organic_search", f"utm_source IS NULL AND http_referer IN {_SEARCH_REFERRER_LIST}"),
    ("paid_nonbrand", "utm_campaign = 'nonbrand'"),
    ("paid_brand", "utm_campaign = 'brand'"),
    ("direct_type_in", "utm_source IS NULL AND http_referer IS NULL"),
]

# As ORGANIC_FIRST with the label 'organic search' and paid social last.
ORGANIC_FIRST_WITH_SOCIAL: Rules = [
    ("organic search", f"utm_source IS NULL AND http_referer IN {_SEARCH_REFERRER_LIST}"),
    ("paid_nonbrand", "utm_campaign = 'nonbrand'"),
    ("paid_brand", "utm_campaign = 'brand'"),
    ("direct_type_in", "utm_source IS NULL AND http_referer IS NULL"),
    ("paid_social", "utm_source = 'socialbook'"),
]


def condition(rule: str) -> Column:
    return F.expr(rule)


def first_match(rules: Rules) -> Column:
    """The label of the first rule that holds, NULL when none does."""
    expr = None
    for label, rule in rules:
        expr = (F.when(condition(rule), F.lit(label)) if expr is None
                else expr.when(condition(rule), F.lit(label)))
    return expr


def independent(rules: Rules) -> dict[str, Column]:
    """Each rule as its own boolean column expression, NULL read as false."""
    return {label: F.coalesce(condition(rule), F.lit(False)) for label, rule in rules}
