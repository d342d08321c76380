"""Allow and block decisions for URLs, carried over to addresses that mean the same page.

A rule names a host and the beginning of a path. URLs that no rule fits take the
decision of their equivalents: a page's address without fragment and tracking
parameters, the canonical address it declares and the one it redirects to are
connected, and each connected component shares its decisions, an allowed member
outweighing a blocked one. Only DataFrame operations are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.graph import connected_components
from runway.session import checkpoint_root
from runway.sources.tables import Tables

ALLOW, BLOCK = "allow", "block"
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
TRACKING = r"(?<=[?&])(?:utm_\w+|fbclid|gclid|ref)=[^&]*&?"
FULL_URL = r"^[A-Za-z][A-Za-z0-9+.-]*://"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

CANONICAL_TAG = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REDIRECT_TAG = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
LINK_TARGET = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
REDIRECT_TARGET = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty for NULL or no ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for NULL or no ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """The URL without scheme, fragment and tracking parameters; NULL for NULL or no ``://``."""
    rest = F.regexp_replace(_after_scheme(url), r"#[\s\S]*$", "")
    host = F.regexp_extract(rest, r"^[^/?]*", 0)
    tail = F.regexp_replace(F.substring(rest, F.length(host) + 1, F.length(rest)), TRACKING, "")
    return F.concat(F.translate(host, CAPITALS, SMALL), F.regexp_replace(tail, r"[?&]$", ""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path the URL's path begins with, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def decision(rule: Column, rules: dict[str, str]) -> Column:
    """What a rule says, or NULL without one."""
    return reduce(lambda other, r: F.when(rule == r, F.lit(rules[r])).otherwise(other), rules, F.lit(None).cast("string"))


def _without_dots(path: Column) -> Column:
    """A path from the root whose ``.`` and ``..`` parts have been followed."""
    parts = F.split(path, "/", -1)
    followed = F.aggregate(
        F.slice(parts, 2, F.size(parts)), F.array(F.lit("")),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    return F.concat(F.array_join(followed, "/"), F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""))


def _absolute(target: Column, page: Column) -> Column:
    """A link target as a full URL, relative ones from the page's own address; NULL for none and for ``mailto:`` and the like."""
    target = F.regexp_replace(target, "&amp;", "&")
    scheme = F.regexp_extract(page, r"^[^:]*:", 0)
    path = F.regexp_extract(target, r"^[^?#]*", 0)
    folder = F.regexp_extract(path_of(page), r"^[\s\S]*/", 0)
    start = F.when(path.startswith("/"), "").when(folder == "", "/").otherwise(folder)
    full_path = F.when(path == "", path_of(page)).otherwise(_without_dots(F.concat(start, path)))
    rest = F.substring(target, F.length(path) + 1, F.length(target))
    return (F.when(target.rlike(FULL_URL), target).when(target.startswith("//"), F.concat(scheme, target))
            .when((target == "") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None).when(target.startswith("#"), page)
            .otherwise(F.concat(scheme, F.lit("//"), host_of(page), full_path, rest)))


def equivalent_urls(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Edges (url, other) from each URL to its plain address and the canonical and redirect targets of its page.

    Plain addresses have no scheme and so never look like a URL of their own.
    """
    url, html = F.col(f"`{url_column}`"), F.col(f"`{html_column}`")
    targets = [_absolute(F.regexp_extract(F.regexp_extract(html, tag, 0), part, 1), url)
               for tag, part in ((CANONICAL_TAG, LINK_TARGET), (REDIRECT_TAG, REDIRECT_TARGET))]
    links = pages.where(url.isNotNull()).select(url.alias("url"), F.array(*targets).alias("targets"))
    links = links.select("url", F.explode(F.array_compact("targets")).alias("target"))
    return (pages.select(url.alias("url"), address_of(url).alias("other"))
            .union(links.select("url", address_of(F.col("target"))))
            .union(links.select("target", address_of(F.col("target"))))
            .where("url IS NOT NULL AND other IS NOT NULL").distinct())


def judge_urls(pages: DataFrame, edges: DataFrame, rules: dict[str, str] | None = None, id_column: str = "page_id",
               url_column: str = "url", default: str = ALLOW) -> DataFrame:
    """Per row of ``pages``: page_id, host, path, rule and verdict.

    ``edges`` connects equivalent URLs. A fitting rule decides; else an allowed
    member of the URL's component, else a blocked one, else ``default``. Only full URLs have
    a say in a component: an address may hold another URL, which isn't its own. NULL URLs
    and those without ``://`` have an empty host and path, no rule and the default
    verdict. Repeated rows, ids and URLs keep their rows.
    """
    rules = RULES if rules is None else rules
    checkpoint_root(pages.sparkSession)
    url = F.col("url")
    components = connected_components(edges)
    said = decision(fitting_rule(host_of(F.col("node")), path_of(F.col("node")), rules), rules)
    decided = (components.where(F.col("node").rlike(FULL_URL)).withColumn("said", said).where("said IS NOT NULL").groupBy("component")
               .agg(F.min("said").alias("inherited")))
    inherited = components.join(decided, "component").select("node", "inherited")
    judged = (pages.select(F.col(f"`{id_column}`").alias("page_id"), F.col(f"`{url_column}`").alias("url"))
              .withColumns({"host": host_of(url), "path": path_of(url)})
              .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)))
    open_url = F.when(F.col("rule").isNull(), url)
    return (judged.withColumn("open_url", open_url).join(inherited, F.col("open_url") == F.col("node"), "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce(decision(F.col("rule"), rules), "inherited", F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The decision on the URL of every page."""
    pages = Tables(spark, folder).read("pages")
    return judge_urls(pages, equivalent_urls(pages))
