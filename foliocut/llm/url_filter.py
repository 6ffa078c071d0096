"""URL allow/block rules that propagate to a page's aliases (redirects and canonical links)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from foliocut.llm.columns import ascii_lower, bind_once, null_to_empty
from foliocut.llm.components import connected_components
from foliocut.operators.groups import join_key_aggregates, skew_safe_left_join
from foliocut.session import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# URL parts stripped during normalization, because sites conventionally drop them on redirect.
_HOST_STRIP_PATTERN = r"^(?:.*@)?(?:(?:www|m)\.(?=.*\.))?|\.?(?::(?:80|443))?\z"
_PATH_STRIP_PATTERN = r"/(?:index\.html?)?\z"
_TRACKING_PARAM_PATTERN = r"^(?:utm_[a-z]+|gclid|fbclid)="
# Comments and scripts are matched only so that tags inside them are skipped.
_LINK_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for `host` and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"a rule needs allow or block, and a host in lower case: {self}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page (`page_id`, `url`, `html`) by rule, falling back to its aliases.

    The longest matching rule applies, and allow rules win ties. URLs are aliases if their
    normalized forms are connected, in either direction, by canonical links, meta refresh redirects
    or `redirects` (`url`, `target`, as logged by a crawler). A page with no matching rule is
    blocked if a rule blocks one of its aliases, crawled or not, unless a rule allows another.

    Returns one row per input row: `page_id`, `host`, `path`, `rule`, `verdict`, `decided_by`
    (rule, alias or default) and `alias_group`, the smallest normalized URL among the aliases.

    A URL that is null or has no `://` has an empty host and path, no aliases, and is allowed.
    Null HTML has no links. Cycles and duplicate rows or links are handled, and other columns are
    ignored. Rules are evaluated sequentially, which scales to a few hundred rules.
    """
    links = array_distinct(extract_alias_links(null_to_empty("html"))).alias("links")
    crawled = materialize(
        pages.select("page_id", null_to_empty("url").alias("url"), links)
    )
    edges = crawled.select("url", explode("links").alias("target"))
    if redirects is not None:
        edges = edges.unionByName(redirects.select("url", "target").dropna())
    edges = edges.withColumn("target", resolve_url(col("url"), col("target")))
    components = connected_components(
        edges.select(normalize_url(col("url")), normalize_url(col("target")))
    )

    edge_urls = edges.select(explode(array("url", "target")).alias("url")).distinct()
    urls = crawled.select("page_id", "url", lit(True).alias("is_page")).unionByName(
        edge_urls, allowMissingColumns=True
    )
    url = col("url")
    salt_columns = ["page_id", "url"]
    parsed = urls.withColumns(
        {"host": url_host(url), "path": url_path(url), "node": normalize_url(url)}
    )
    with_rule = parsed.withColumn(
        "rule", _match_longest_rule(col("host"), col("path"), rules)
    )
    with_root = skew_safe_left_join(
        with_rule, components, ["node"], salt_columns
    ).withColumn("root", coalesce("root", "node"))
    only_blocked = bool_and(col("rule.verdict") == BLOCK).alias("only_blocked")
    with_group_status = join_key_aggregates(
        with_root, ["root"], salt_columns, only_blocked
    )
    alias_verdict = when(col("only_blocked"), BLOCK).when(~col("only_blocked"), ALLOW)
    decided_by = when(col("rule").isNotNull(), "rule").when(
        alias_verdict.isNotNull(), "alias"
    )
    return with_group_status.filter("is_page").select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", alias_verdict, lit(ALLOW)).alias("verdict"),
        decided_by.otherwise("default").alias("decided_by"),
        col("root").alias("alias_group"),
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, in ASCII lowercase."""
    return bind_once(regexp_extract(url, _URL_PARTS_PATTERN, 1), ascii_lower)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that its common variants compare equal. Returns null if it has no host.

    Strips the scheme, user info, default port, `www.` or `m.` prefix, trailing slash, index file,
    tracking parameters and fragment, and sorts the query parameters.
    """
    host = regexp_replace(url_host(url), _HOST_STRIP_PATTERN, "")
    path = regexp_replace(url_path(url), _PATH_STRIP_PATTERN, "")
    parameters = F.filter(
        split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), "(?s)^(?=.)", "?")
    return bind_once(
        host, lambda hostname: when(hostname != "", concat(hostname, path, query))
    )


def extract_alias_links(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(?:^|\s)canonical(?:\s|$)"
        )
        is_refresh = _extract_attribute(tag, "http-equiv").rlike("(?i)^refresh$")
        refresh_target = regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )
        raw_target = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_target
        )
        return replace(trim(raw_target), lit("&amp;"), lit("&"))

    tags = array_remove(regexp_extract_all(html, lit(_LINK_TAG_PATTERN), 1), "")
    return F.filter(transform(tags, extract_target), lambda link: link != "")


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve `link` against `base` to an absolute URL."""
    origin, path = regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0), url_path(base)
    base_dir = regexp_extract(path, "(?s)^/(.*/)", 1)
    link_path, suffix = (
        regexp_extract(link, r"(?s)^/?([^?#]*)(.*)", group) for group in (1, 2)
    )
    merged_path = when(link.startswith("/"), link_path).otherwise(
        concat(base_dir, link_path)
    )
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit("https:"), link))
        .when(link.startswith("#") | (link == ""), base)
        .when(link.startswith("?"), concat(origin, path, link))
        .otherwise(concat(origin, lit("/"), _remove_dot_segments(merged_path), suffix))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        child = concat(acc, array(segment))
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    segments = split(regexp_replace(path, r"(?:^|/)\.\.?\z", "$0/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""", 1)
    return regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != ALLOW)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name string, verdict string>"))
