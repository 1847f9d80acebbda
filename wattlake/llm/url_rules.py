"""URL filters: a rule list, and association rules mined from URLs with known verdicts.

Listed rules name a host and a path prefix. What they don't cover is judged by rules that
FP-growth finds in labelled URLs: combinations of URL tokens that nearly always carry one verdict.
Mined rules are matched through an inverted index on their rarest item.
"""

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.columns import private_name, stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICT = "verdict="
# Token sets of more than one in FREQUENT rows are dealt over SHARES tasks.
FREQUENT, SHARES = 200, 32


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule is a verdict and a host with a path, such as ``("block", "example.org/ads/")``. It fits
    the host and its subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """Distinct tokens of a URL, each marked with its place: host labels, words of the path, query keys.

    Runs of digits count as one token each, so page numbers make no tokens of their own.
    """
    def marked(mark: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(mark), p))

    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), F.lit(""))
    words = F.split(F.regexp_replace(F.translate(path, _UPPER, _LOWER), r"\d+", "0"), r"[/._-]+")
    keys = F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1))
    return F.array_sort(F.array_distinct(F.concat(
        marked("host=", F.split(host, r"\.")), marked("path=", words), marked("query=", keys))))


def _companions(rows: DataFrame, tokens: str, min_support: float) -> DataFrame:
    """``item`` and ``members``: the tokens of at least ``min_support`` of all rows, those of the very same rows together.

    Two tokens occur in the same rows if their counts and the sums of the hashes of their rows' token sets agree.
    """
    least = min_support * rows.count()
    seen = rows.select(F.xxhash64(tokens).cast("decimal(28,0)").alias("row"), F.explode(F.array_distinct(tokens)).alias("token"))
    counted = seen.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("row").alias("rows")).where(F.col("n") >= least)
    return counted.groupBy("n", "rows").agg(F.array_sort(F.collect_list("token")).alias("members")).select(
        F.col("members")[0].alias("item"), "members")


def mine_rules(labelled: DataFrame, tokens: str, verdict: str, min_support: float = 0.005,
               min_confidence: float = 0.9) -> DataFrame:
    """Association rules from token sets with a known verdict: ``antecedent``, ``verdict``, ``confidence``, ``support``.

    An antecedent is a list of items, and an item the list of all tokens that occur in the same labelled rows; a URL
    has the item if it has one of them. Mining one token of each keeps the number of combinations down where URLs share
    many tokens. Rows with a null verdict teach nothing. A rule stays if it reaches both bounds and no rule on
    fewer of its items is as sure of the same verdict. No rows, or no frequent tokens, give no rules.
    """
    known = labelled.where(F.col(verdict).isNotNull() & F.col(tokens).isNotNull())
    companions = stored(labelled.sparkSession, _companions(known, tokens, min_support), "url_items")
    # At most 1 / min_support times the mean number of tokens of a URL are frequent, whatever the number of rows.
    spare = [r["token"] for r in companions.select(F.explode(F.slice("members", 2, F.size("members"))).alias("token")).collect()]
    items = F.array_distinct(tokens)
    if spare:
        items = F.array_except(items, F.lit(spare))
    items = F.concat(items, F.array(F.concat(F.lit(VERDICT), F.col(verdict))))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(known.select(items.alias("items")))
    rules = model.associationRules.where(F.col("consequent")[0].startswith(VERDICT)).select(
        F.array_sort("antecedent").alias("antecedent"),
        F.substring(F.col("consequent")[0], len(VERDICT) + 1, 1000).alias("verdict"), "confidence", "support")
    wide = rules.select(F.col("antecedent").alias("wide"), "verdict", F.col("confidence").alias("wide_confidence"))
    # A narrower rule drops one item or more; it meets the wider one on any item it keeps.
    narrow = rules.withColumn("item", F.col("antecedent")[0])
    redundant = (wide.withColumn("item", F.explode("wide")).join(narrow, ["item", "verdict"])
                 .where((F.size("antecedent") < F.size("wide")) & (F.size(F.array_except("antecedent", "wide")) == 0)
                        & (F.col("confidence") >= F.col("wide_confidence")))
                 .select(F.col("wide").alias("antecedent"), "verdict").distinct())
    kept = rules.join(redundant, ["antecedent", "verdict"], "left_anti")
    return (kept.withColumn("item", F.explode("antecedent")).join(companions, "item")
            .groupBy("antecedent", "verdict", "confidence", "support").agg(F.array_sort(F.collect_list("members")).alias("items"))
            .select(F.col("items").alias("antecedent"), "verdict", "confidence", "support"))


def match_rules(urls: DataFrame, tokens: str, rules: DataFrame) -> DataFrame:
    """Adds ``mined``, the surest rule whose items a row all has (struct of confidence, support, antecedent, verdict).

    Each rule is filed under the tokens of its rarest item, so common tokens lead to few rules. Equal
    token sets are matched once, and the rows of a frequent set are dealt over ``SHARES`` tasks. Ties go to the better
    supported rule; without a match ``mined`` is null.
    """
    spread = rules.select("*", F.explode("antecedent").alias("item"))
    frequency = spread.groupBy("item").agg(F.sum("support").alias("frequency"))
    rarest = spread.join(frequency, "item").groupBy("antecedent", "verdict", "confidence", "support").agg(
        F.min_by("item", F.struct("frequency", "item")).alias("item")).withColumn("token", F.explode("item")).drop("item")
    sets = urls.groupBy(F.col(tokens).alias("tokens")).agg(F.count(F.lit(1)).alias("n"))
    sets = stored(urls.sparkSession, sets.where("tokens is not null"), "url_token_sets")
    hits = (sets.withColumn("token", F.explode("tokens")).join(rarest, "token")
            .where(F.forall("antecedent", lambda item: F.arrays_overlap(item, F.col("tokens"))))
            .groupBy("tokens").agg(F.max(F.struct("confidence", "support", "antecedent", "verdict")).alias("mined")))
    # Fewer than FREQUENT sets can hold more than that share of all rows.
    total = sets.agg(F.sum("n")).first()[0] or 0
    frequent = [r["hash"] for r in sets.where(F.col("n") * FREQUENT > total).select(F.xxhash64("tokens").alias("hash")).collect()]
    share = private_name("share")
    is_frequent = F.xxhash64(tokens).isin(frequent)
    one, every = F.lit(0).cast("long"), F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))
    urls = urls.drop("mined").withColumn(
        share, F.when(F.xxhash64(tokens).isin(frequent), F.pmod(F.monotonically_increasing_id(), F.lit(SHARES))).otherwise(one))
    hits = hits.withColumn(share, F.explode(F.when(F.xxhash64("tokens").isin(frequent), every).otherwise(F.array(one))))
    hits = hits.withColumnRenamed("tokens", tokens)
    return urls.join(hits, [tokens, share], "left").drop(share)


def judge_urls(pages: DataFrame, url: str, rules: Sequence[tuple[str, str]], default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    The longest listed rule decides. The URLs that listed rules decide are the labelled examples
    from which rules for the others are mined; a URL that neither kind covers gets
    ``default``. Null and empty URLs have an empty host and path. Input columns named like an output are replaced.
    """
    listed, tokens = private_name("listed"), private_name("tokens")
    pages = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    pages = pages.withColumn(listed, listed_rule(F.col("host"), F.col("path"), rules))
    pages = pages.withColumn(tokens, url_tokens(F.col("host"), F.col("path"), F.col(url)))
    mined = mine_rules(pages.select(tokens, F.col(listed)["verdict"].alias("known")), tokens, "known")
    judged = match_rules(pages, tokens, mined)
    return judged.withColumns({
        "rule": F.col(listed)["rule"],
        "verdict": F.coalesce(F.col(listed)["verdict"], F.col("mined")["verdict"], F.lit(default)),
    }).drop(listed, tokens, "mined")
