"""URL filters whose block decisions also reach a page's other addresses.

Rules name a host and the beginning of a path. A page that no rule fits may still
be known under an address that a rule blocks: addresses are equivalent when one
redirects to the other, or names it as its canonical address, or differs from it
only in ways that do not change the page. Equivalent addresses form connected
components, and a blocked one blocks all of its component that no rule decides,
unless the component also has an explicitly allowed address. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that tell where a visitor came from and do not choose the page.
_TRACKING = r"(^|&)(utm_[a-z]+|gclid|fbclid|ref|source)=[^&]*"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; else an empty text."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; else an empty text."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def normal_form(url: Column) -> Column:
    """One spelling for addresses that lead to the same page.

    Leaves out the scheme, ``www.``, the fragment, tracking parameters and a slash
    at the end. Null if the url has no host.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), "^&", "")
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    page = F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(host != "", page)


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links by which pages name another address of theirs: ``url, target``.

    Reads canonical links and immediate redirects from the markup. Targets may be
    absolute, or relative to the host or to the page's folder.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    canonical = F.regexp_extract(html, r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract(html, r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    targets = F.array(
        F.regexp_extract(canonical, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
        F.regexp_extract(refresh, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1),
    )
    found = pages.select(F.col(url_col).alias("url"), F.explode(targets).alias("link")).where("link <> '' and url is not null")
    site = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_replace(path_of(F.col("url")), "[^/]*$", "")
    target = (
        F.when(F.col("link").contains("://"), F.col("link"))
        .when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link"))
        .when(F.col("link").startswith("/"), F.concat(site, "link"))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), "link"))
    )
    return found.select("url", target.alias("target"))


def _matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each url; of equally long ones, an allowing one."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "action")
    fitting = urls.select("url", "path", F.explode(domains).alias("domain")).join(rules, "domain").where("startswith(path, start)")
    rule = F.concat("domain", "start")
    rank = F.struct(F.length(rule).alias("length"), (F.col("action") == ALLOW).alias("allows"), rule.alias("rule"))
    return fitting.groupBy("url").agg(F.max(rank).alias("best")).select("url", "best.rule", "best.allows")


def _node(url: str) -> Column:
    """A number for each page; null for a url without a host, which is no address of any other."""
    page = normal_form(F.col(url))
    return F.when(page.isNotNull(), F.xxhash64(page))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Allow or block every page by its url and its equivalent addresses.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``: a rule fits its
    host and all subdomains where the url's path starts with the rule's, and the
    longest rule decides. ``redirects`` may add known redirects as ``url, target``.
    Pages that no rule fits are blocked if an equivalent address is blocked and none
    is explicitly allowed.

    Returns one row for each row of ``pages``: ``id_col, host, path, rule`` (the
    deciding rule, else null) and ``verdict``. A url that is null or has no
    ``://`` has an empty host and path, fits no rule and is allowed.
    """
    links = declared_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    known = pages.select(F.col(url_col).alias("url")).where("url is not null")
    known = known.unionByName(links.select(F.explode(F.array("url", "target")).alias("url"))).distinct()
    urls = known.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), _node("url").alias("node"))
    ruled = urls.where("host <> ''").join(_matched(urls.where("host <> ''"), rules), "url", "left")
    components = connected_components(links.select(_node("url").alias("src"), _node("target").alias("dst")))
    placed = ruled.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    decided = placed.groupBy("component").agg(F.max(~F.col("allows")).alias("blocked"), F.max("allows").alias("allowed"))
    inherited = F.col("blocked") & ~F.coalesce("allowed", F.lit(False))
    blocks = F.coalesce(~F.col("allows"), inherited, F.lit(False))
    verdicts = placed.join(decided, "component").select("url", "rule", F.when(blocks, BLOCK).otherwise(ALLOW).alias("verdict"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    return rows.join(verdicts, "url", "left").select(
        F.col("id").alias(id_col),
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
    )
