"""Allowing and blocking URLs by pattern rules, with built-in functions only.

Each rule is filed under one of its literal tokens: the one that the fewest addresses contain. An address
fetches the rules filed under its own tokens, and only those run their regular expression. So the work
follows the number of likely matches, not addresses times rules.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.rows import unpack_row_struct, row_struct
from daybook.operators.skew import broadcast_if_small, skew_join
from daybook.scratch import checkpointed

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Next to a wildcard, a run of letters may be only a part of the address's token.
_LITERAL_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
_CATCH_ALL_TOKEN = ""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    return _lower_ascii(
        F.regexp_extract(_null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no host part."""
    return F.regexp_extract(_null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Every row of ``pages`` with the ``host`` and ``path`` of its ``url``, the deciding ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block; anything else raises), and may be of any
    size. A rule fits its host and all subdomains if the path starts with the rule's. ``*`` stands for any
    characters, and a null or empty host or path fits all. The longest rule wins; among equally long ones
    block wins, then the last in alphabetical order. If none fits, ``rule`` is null and the verdict ``default``.

    A null or empty URL, or one without ``://``, has an empty host and path. Long URLs are read whole. Repeated
    rows stay and are judged once. Other columns are kept, unless they have a result's name. No rows give no rows.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    url = F.col("url")
    rows = pages.select(
        row_struct(), url_host(url).alias("host"), url_path(url).alias("path")
    )
    address = F.concat("host", "path")
    tokens = F.array_union(
        F.regexp_extract_all(address, F.lit(_TOKEN_PATTERN), 0),
        F.array(F.lit(_CATCH_ALL_TOKEN)),
    )
    postings = checkpointed(rows.select("host", "path").distinct()).withColumn(
        "token", F.explode(tokens)
    )

    index = broadcast_if_small(
        checkpointed(build_rule_index(rules, postings.select("token")))
    )
    winners = (
        skew_join(
            postings,
            index,
            ["token"],
            F.regexp_like(address, F.col("pattern")),
            how="inner",
        )
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("winner"))
    )
    results = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("winner.rule"),
    }
    verdict = F.coalesce("winner.verdict", F.lit(default))
    return unpack_row_struct(
        skew_join(rows, winners, ["host", "path"]), {**results, "verdict": verdict}
    )


def build_rule_index(rules: DataFrame, seen: DataFrame) -> DataFrame:
    """Each distinct ``rule`` and ``verdict`` with its ``pattern``, under its ``token`` that is rarest in ``seen``."""
    choices = _compile_rules(rules).select(
        "rule", "verdict", "pattern", F.explode("tokens").alias("token")
    )
    uses = seen.groupBy("token").agg(F.count("*").alias("uses"))
    rarity = F.struct(F.coalesce("uses", F.lit(0)), -F.length("token"), "token")
    return (
        skew_join(choices, uses, ["token"])
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min_by("token", rarity).alias("token"))
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    host = F.coalesce(F.nullif(_lower_ascii(F.col("host")), F.lit("")), F.lit("*"))
    path = _null_to_empty(F.col("path"))
    # A path is a prefix, so it ends in an unwritten wildcard.
    spelled_out = F.concat(host, path, F.when(path != "", "*").otherwise(""))
    tokens = F.array_union(
        F.regexp_extract_all(spelled_out, F.lit(_LITERAL_TOKEN_PATTERN), 0),
        F.array(F.lit(_CATCH_ALL_TOKEN)),
    )
    pattern = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    unknown = F.raise_error(
        F.concat(F.lit("neither allow nor block: the verdict of the rule "), host, path)
    )
    verdict = F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict")).otherwise(
        unknown
    )
    return rules.select(
        F.concat(host, path).alias("rule"),
        verdict.alias("verdict"),
        pattern.alias("pattern"),
        tokens.alias("tokens"),
    )


def _wildcard_to_regex(text: Column, wildcard: str) -> Column:
    return F.regexp_replace(
        F.regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0"), r"\*+", wildcard
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))
