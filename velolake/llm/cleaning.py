"""The operators as steps that take documents and return those that are left, with all their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.llm.language import UNKNOWN, LanguageModel, identify
from velolake.llm.near_duplicates import near_duplicate_groups
from velolake.llm.quality_rules import keep_good
from velolake.llm.repeated_bytes import remove_repeated_bytes

__all__ = ["cut_repeated_text", "keep_first_of_groups", "keep_good", "keep_identified"]

#: Documents whose likeliest language is less probable than this are rejected.
SURE = 0.4


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Documents in a language that the model knows; those without letters go.

    A model without languages rejects only texts without letters.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(_wrapped(docs), model)
    return _unwrapped(found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= SURE)), docs)


def keep_first_of_groups(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near copies, and rows without an id."""
    later = near_duplicate_groups(docs).where("class_id != doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_text(docs: DataFrame) -> DataFrame:
    """Every document without text that an earlier one has; ``n_chars``, if present, follows the text."""
    left = remove_repeated_bytes(_wrapped(docs), whole_characters=True)
    out = _unwrapped(left.withColumn("text", F.col("kept").cast("string")), docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def _wrapped(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in one, so that no name clashes with what an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others).alias("others") if others else F.lit(0).alias("others"))


def _unwrapped(wrapped: DataFrame, docs: DataFrame) -> DataFrame:
    return wrapped.select(*(F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in docs.columns))
