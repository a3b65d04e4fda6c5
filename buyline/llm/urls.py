"""Judge pages by host and path rules, and let block decisions follow redirects.

A blocked page often stands under further addresses: ones that redirect to it, or pages
that name it as their canonical address.  Such addresses are equivalent, and so are those
they lead to in turn.  Connected components over all these links give the groups, and a
group's block decision reaches the members that no rule names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyline.llm.components import connected_components
from buyline.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
#: A host with very many pages is spread over so many tasks.
HOST_PARTS = 32

# A tag ends at its first > and holds no <, so a search never runs on past a broken tag.
_CANONICAL = r"(?i)<link\b(?=[^<>]*\brel\s*=\s*[\"']?canonical\b)[^<>]*>"
_REFRESH = r"(?i)<meta\b(?=[^<>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^<>]*>"
_HREF = r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH_URL = r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased.

    Empty for a null and for a text without ``://``.
    """
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty where ``url_host`` finds no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One spelling for each address: scheme and host in lower case, a path always, no fragment.

    Null for what is no full URL.
    """
    scheme = F.lower(F.regexp_extract(url, r"(?s)\A\s*([A-Za-z][A-Za-z0-9+.-]*)://", 1))
    path = url_path(url)
    query = F.regexp_extract(url, r"(?s)\A[^?#]*(\?[^#]*)", 1)
    whole = F.concat(scheme, F.lit("://"), url_host(url), F.when(path == "", F.lit("/")).otherwise(path), query)
    return F.when((scheme != "") & (url_host(url) != ""), whole)


def _resolved(link: Column, page: Column) -> Column:
    """The address that ``link`` means on the page of address ``page``; null for an empty link."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    scheme, origin = F.regexp_extract(page, r"(?s)\A([^/]*)//", 1), F.regexp_extract(page, r"(?s)\A[^/]*//[^/?]*", 0)
    file, folder = F.regexp_extract(page, r"(?s)\A[^?]*", 0), F.regexp_extract(page, r"(?s)\A[^?]*/", 0)
    full = (
        F.when(link == "", None)
        .when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(file, link))
        .otherwise(F.concat(folder, link))
    )
    return address(full)


def stated_links(pages: DataFrame) -> DataFrame:
    """(a, b): each page's address and the one that its canonical link or its refresh tag names.

    ``pages`` has url and html; the first tag of each kind counts.  Links within one address
    are left out.  ``.`` and ``..`` in relative links are taken as they are written.
    """
    tags = pages.select(
        address(F.col("url")).alias("a"),
        F.array(
            F.regexp_extract(F.regexp_extract("html", _CANONICAL, 0), _HREF, 1),
            F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), _REFRESH_URL, 1),
        ).alias("links"),
    )
    return tags.select("a", F.explode("links").alias("link")).where("link <> ''").select("a", _resolved(F.col("link"), F.col("a")).alias("b")).where("a <> b")


def with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (host, path and others) with the struct ``best`` of the rule that fits, or null.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains where the
    path starts with the rule's; the longest counts, host and path together, then the one
    of the longer host, then an allow.  Hosts are matched once each, however many URLs they have.
    """
    by_host = rules.where("host <> '' and path is not null and verdict is not null").groupBy("host").agg(
        F.collect_set(
            F.struct(
                (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                (F.col("verdict") == ALLOW).alias("allows"), F.concat("host", "path").alias("rule"), "path",
            )
        ).alias("found")
    )
    labels = F.split("host", r"\.")
    # A suffix of more labels than any rule has cannot match.
    most = F.least(F.size("labels"), by_host.agg(F.max(F.size(labels))).scalar())
    hosts = urls.select("host").distinct().where("host <> ''").withColumn("labels", labels)
    suffix = F.array_join(F.slice("labels", F.size("labels") - F.col("n") + 1, F.col("n")), ".")
    of_host = (
        hosts.select(F.col("host").alias("of_host"), "labels", F.explode(F.sequence(F.lit(1), most)).alias("n"))
        .select("of_host", suffix.alias("host"))
        .join(by_host, "host")
        .groupBy("of_host")
        .agg(F.flatten(F.collect_list("found")).alias("found"))
    )
    best = F.array_max(F.filter("found", lambda r: F.startswith(F.col("path"), r["path"])))
    of_host = of_host.withColumn("of_part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    part = F.pmod(F.xxhash64("path"), F.lit(HOST_PARTS))
    same = (F.col("host") == F.col("of_host")) & (part == F.col("of_part"))
    return urls.join(of_host, same, "left").select(*urls.columns, best.alias("best"))


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, url, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html).

    ``rules`` is a table of host, path and verdict (``allow`` or ``block``), see ``with_rule``;
    ``redirects`` one of from_url and to_url.  Redirects and the links that pages state make
    groups of equivalent addresses.  A page that a rule fits follows it, so an explicit allow
    stands whatever the page's aliases are.  Another page is blocked if a rule blocks an
    address of its group, fetched or not, and no rule allows one; else it is allowed.

    Null URLs and ones without ``://`` have an empty host and path and are allowed.  Repeated
    rows are judged alike, other columns are ignored, an empty table gives an empty one.
    """
    links = stated_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(address(F.col("from_url")), address(F.col("to_url"))).where("from_url is not null and to_url is not null").toDF("a", "b").where("a <> b"))
    groups = stored(connected_components(links), "aliases")
    judged = with_rule(groups.withColumns({"host": url_host(F.col("node")), "path": url_path(F.col("node"))}), rules)
    blocked = judged.groupBy("component").agg(F.min("best.allows").alias("least"), F.max("best.allows").alias("most")).where("not least and not most")
    aliases = groups.join(blocked, "component").select(F.col("node").alias("address"), F.lit(True).alias("blocked"))
    rows = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), address(F.col("url")).alias("address"))
    own = F.when(F.col("best.allows"), ALLOW).when(F.col("best").isNotNull(), BLOCK)
    return with_rule(rows, rules).join(aliases, "address", "left").select(
        "page_id", "url", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce(own, F.when(F.col("blocked"), BLOCK), F.lit(ALLOW)).alias("verdict"),
    )
