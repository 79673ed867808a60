"""Match URLs against allowlists and blocklists of any size.

A rule consists of a host and a path. It matches URLs on that host or its subdomains whose path
starts with the rule's path. Each URL is expanded into *lookup expressions*: every host suffix
combined with every path prefix. Expressions are equi-joined to rules on a short SHA-256 prefix, and
only the few candidate matches are verified against the full digest.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    flatten,
    left,
    lit,
    lower,
    regexp_extract,
    sha2,
    shiftright,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from boxledger.llm.expressions import let
from boxledger.operators.joins import broadcast_if_small, join_aggregate
from boxledger.sources.folders import store

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Return the path after the host, up to ``?`` or ``#``, or an empty string if there is none."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = ALLOW,
    prefix_bits: int = 32,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (host plus path) and ``verdict``.

    ``rules`` has the columns of ``RULE_SCHEMA``. The longest matching rule takes precedence; ties
    go to block rules, then to the longer host. Rules without a host are ignored, a null path is
    treated as empty, and any verdict other than allow blocks. If no rule matches, as with a null or
    empty URL or an empty rule list, ``rule`` is null and the verdict is ``default``.

    Every row gets a verdict, including duplicates, and existing columns with the output names are
    overwritten. Only suffix and prefix lengths that occur in the rules are generated, so the number
    of lookup expressions is bounded regardless of URL length.
    """
    index = store(_build_rule_index(rules, prefix_bits))
    label_counts, path_lengths = index.agg(
        *map(collect_set, ("labels", "path_length"))
    ).first()

    parsed = pages.select(
        struct("*").alias("row"),
        struct(extract_host(url).alias("host"), extract_path(url).alias("path")).alias(
            "place"
        ),
    )
    expressions = _build_lookup_expressions(col("place"), label_counts, path_lengths)
    lookups = parsed.select("place", explode(expressions).alias("expression"))
    hashed = lookups.withColumn("prefix", _hash_prefix(col("expression"), prefix_bits))
    candidates = hashed.join(
        broadcast_if_small(index.select("prefix", "digest", "claim")), "prefix"
    )
    verified_match = when(_digest(col("expression")) == col("digest"), col("claim"))
    best_matches = candidates.groupBy("place").agg(
        F.max(verified_match).alias("winner")
    )

    is_blocked = col("winner.blocks")
    new_columns = {
        "host": col("place.host"),
        "path": col("place.path"),
        "rule": col("winner.rule"),
        "verdict": when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default),
    }
    passthrough = [
        col("row")[name].alias(name) for name in pages.drop(*new_columns).columns
    ]
    joined = join_aggregate(parsed, best_matches, "place", "left")
    return joined.select(
        *passthrough, *(value.alias(name) for name, value in new_columns.items())
    )


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _hash_prefix(expression: Column, bits: int) -> Column:
    first_60_bits = conv(substring(sha2(expression, 256), 1, 15), 16, 10).cast("long")
    return shiftright(first_60_bits, 60 - bits)


def _build_rule_index(rules: DataFrame, prefix_bits: int) -> DataFrame:
    """Index the rules by hash. Among a URL's matches, the highest ``claim`` takes precedence."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    precedence = struct(
        F.length(rule).alias("length"),
        (~lower("verdict").eqNullSafe(ALLOW)).alias("blocks"),
        F.length(host).alias("host_length"),
        rule.alias("rule"),
    )
    is_valid = host.rlike(r"\A[^/]+\z") & ((path == "") | path.startswith("/"))
    entries = rules.where(is_valid).select(
        _hash_prefix(rule, prefix_bits).alias("prefix"),
        _digest(rule).alias("digest"),
        precedence.alias("claim"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    return entries.distinct()


def _build_lookup_expressions(
    url_parts: Column, label_counts: list[int], path_lengths: list[int]
) -> Column:
    suffixes = [
        substring_index(url_parts["host"], ".", -count) for count in label_counts
    ]
    lengths = lit(path_lengths).cast("array<int>")
    prefixes = transform(lengths, lambda length: left(url_parts["path"], length))

    def combine_with_hosts(paths: Column) -> Column:
        hosts = array_distinct(array(*suffixes).cast("array<string>"))
        return transform(
            hosts, lambda host: transform(paths, lambda path: concat(host, path))
        )

    return flatten(let(array_distinct(prefixes), combine_with_hosts))
