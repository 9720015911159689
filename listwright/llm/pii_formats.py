"""Synthetic training data for the PII detector, generated from format templates.

Real annotated PII is rarely available and should not be shared. These examples cover common PII
formats and the hard negatives that resemble them. Teams with their own annotations can use those
instead of, or in addition to, the synthetic data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.llm.pii_candidates import (
    NON_PII_CONTEXT_WORDS,
    PII_CONTEXT_WORDS,
    luhn_remainder,
)

# Template placeholders: # is a digit, ? a letter and % a hex digit. A trailing = is a valid Luhn
# check digit and a trailing ! an invalid one.
_PII_TEMPLATES = {
    "email": (
        *("????.???@?????.com", "????## @ ?????.org", "????? [at] ?????.net"),
        *(
            "????(at)?????(dot)com",
            "?????? at ????? dot com",
            "??.?? [at] ???? [dot] co [dot] uk",
        ),
    ),
    "ip": (
        *(
            "1##.##.1##.##",
            "1#[.]1##[.]#[.]1##",
            "1##.1#.##[.]##",
            "1# dot ## dot 1## dot #",
        ),
        *(
            "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%",
            "2001:db8::%%%%:%%%",
            "fe80::%%%%:%%%%:%%%%",
        ),
    ),
    "card": (
        *("4##############=", "4### #### #### ###=", "5###-####-####-###="),
        *(
            "4###.####.####.###=",
            "5###/####/####/###=",
            "37## ###### ####=",
            "34##.######.####=",
        ),
    ),
    "phone": (
        *("+1 (###) ###-####", "+## ### ### ###", "+## ## #### ####", "(###) ###-####"),
        *(
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
            "0###/#######",
        ),
    ),
}
# Templates labeled as phone numbers only when preceded by a PII context word.
_AMBIGUOUS_TEMPLATES = ("9#########", "6## ### ###", "8## ### ####")
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "look at ?????.com",
        "???? at ??????.org",
        "1#:##:##",
        "%%:%%:%%:%%:%%:%%",
        "#.#.9##.#",
    ),
    *(
        "4##############!",
        "#### #### #### ###!",
        "5###.####.####.###!",
        "####-####-####-###!",
    ),
    *(
        "20##-0#-1#",
        "19##/1#/2#",
        "1#.0#.2#",
        "19## 19## 20##",
        "1#.###.###",
        "2# ### ###",
    ),
    *("1#######", "1###########", "978-#-###-#####-#", "%%a##########f%%", "1# 2# 3#"),
    *("c%e#########", "#########b%d", "7##.8##.9##.###"),
)
_NEUTRAL_CONTEXT_WORDS = ("", "and", "see the", "it is", "una", "mit dem")
_SENTENCE_ENDINGS = ("", ".", ", and so on", " today", "\nNext", ")")


def generate_synthetic_examples(spark: SparkSession, n: int = 6000) -> DataFrame:
    """Generate ``n`` synthetic sentences (``doc_id``, ``text``) with labeled PII ``spans``."""
    pii_context, non_pii_context, neutral_context = range(3)
    cases = [
        *(
            (template, context, kind)
            for kind, templates in _PII_TEMPLATES.items()
            for template in templates
            for context in (pii_context, neutral_context)
        ),
        *((template, pii_context, "phone") for template in _AMBIGUOUS_TEMPLATES),
        *(
            (template, context, "")
            for template in _AMBIGUOUS_TEMPLATES + _HARD_NEGATIVE_TEMPLATES
            for context in (non_pii_context, neutral_context)
        ),
        *((template, pii_context, "") for template in _HARD_NEGATIVE_TEMPLATES),
        *(
            (template, non_pii_context, "")
            for template in _PII_TEMPLATES["phone"]
            if template[0] in "#0"
        ),
    ]
    templates, contexts, kinds = zip(*cases)
    context_words = [
        _choose_by_hash(words, "cue")
        for words in (PII_CONTEXT_WORDS, NON_PII_CONTEXT_WORDS, _NEUTRAL_CONTEXT_WORDS)
    ]
    context_word = F.array(*context_words)[
        _choose_by_hash(contexts, "case").cast("int")
    ]
    parts = spark.range(n, numPartitions=1 + n // 100_000).select(
        "id",
        _choose_by_hash(kinds, "case").alias("kind"),
        F.ltrim(
            F.concat(context_word, _choose_by_hash((" ", ": ", " is "), "joint"))
        ).alias("lead"),
        _fill_template(_choose_by_hash(templates, "case")).alias("value"),
    )
    start = F.length("lead")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts.select(
        F.col("id").alias("doc_id"),
        F.concat(
            "lead",
            _fill_check_digit(F.col("value")),
            _choose_by_hash(_SENTENCE_ENDINGS, "end"),
        ).alias("text"),
        F.when(F.col("kind") != "", F.array(span)).otherwise(F.array()).alias("spans"),
    )


def _choose_by_hash(values: tuple, salt: str) -> Column:
    options = F.split(F.lit("|".join(map(str, values))), r"\|")
    return options[F.pmod(F.hash("id", F.lit(salt)), F.lit(len(values)))]


def _fill_template(template: Column) -> Column:
    alphabets = {
        "#": "0123456789",
        "?": "abcdefghijklmnopqrstuvwxyz",
        "%": "0123456789abcdef",
    }

    def fill_placeholder(char: Column, index: Column) -> Column:
        choices = F.coalesce(
            *(
                F.when(char == placeholder, alphabet)
                for placeholder, alphabet in alphabets.items()
            ),
            char,
        )
        return F.substr(
            choices, F.pmod(F.hash("id", index), F.length(choices)) + 1, F.lit(1)
        )

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")


def _fill_check_digit(value: Column) -> Column:
    checksum_offset = F.when(
        value.endswith("!"), F.pmod(F.hash("id"), F.lit(9)) + 1
    ).otherwise(0)
    digit = F.pmod(
        checksum_offset - luhn_remainder(F.concat(value, F.lit("0"))), F.lit(10)
    )
    return F.regexp_replace(value, F.lit("[=!]$"), digit.cast("string"))
