"""Suggested repairs for malformed CSV lines that have only one reasonable interpretation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.core.joins import lookup
from tablegate.core.scratch import keep
from tablegate.functions.logic import all_of, evaluate_once
from tablegate.functions.numbers import parse_float
from tablegate.sources.archives import (
    REORDERED,
    header_names,
    header_style,
    is_data_line,
    text_fields,
)
from tablegate.spec import Field, Table

# An integer with padding or up to two zero decimals. Three are ambiguous: "1.000" might mean a thousand.
MISFORMATTED_INTEGER = r"\A[ \t]*([+-]?\d+)(?:\.00?)?[ \t]*\z"
CURRENCY_SIGN = r"\A *\p{Sc}|\p{Sc} *\z"
DECIMAL_COMMA = r"\A( *[+-]?\d+),(\d\d? *)\z"

KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def repair_lines(archive_df: DataFrame, table: Table) -> DataFrame:
    """Return an archive's data lines with the repaired text in ``line`` and the raw text in ``original_line``.

    Fields are reordered to match the schema if the file's header uses a different order. Numbers are
    stripped of padding, zero decimals and currency signs, and decimal commas become points. Text is
    trimmed only if that fixes a rule violation. Missing values are never imputed, and lines without
    these errors are left unchanged.
    """
    header_columns = header_names(F.col("line"))
    positions = F.array(
        *[F.array_position(header_columns, name).cast("int") for name in table.columns]
    )
    is_reordered = (F.col("line_no") == 1) & (
        header_style(F.col("line"), table) == REORDERED
    )
    layouts_df = keep(
        archive_df.where(is_reordered).select("file_name", positions.alias("places")),
        "layouts",
    )
    lines_df = lookup(
        archive_df.where(is_data_line()), layouts_df, "file_name", keys_from=archive_df
    )

    def build_repaired_column(index: int, field: Field) -> Column:
        position = F.coalesce(F.col("places")[index], F.lit(index + 1))
        return _repair_field(F.element_at("sent", position), field, table).alias(
            field.name
        )

    parsed_df = lines_df.select(
        "*", evaluate_once(text_fields(F.col("line"), len(table.fields)).alias("sent"))
    )
    repaired_df = parsed_df.select(
        "*",
        evaluate_once(
            *[build_repaired_column(*entry) for entry in enumerate(table.fields)]
        ),
    )
    is_unchanged = F.array(*table.columns).eqNullSafe(F.col("sent"))
    line = F.when(is_unchanged, F.col("line")).otherwise(
        F.to_csv(F.struct(*table.columns), KEEP_WHITESPACE_OPTIONS)
    )
    return repaired_df.select(
        "file_name", "line_no", line.alias("line"), F.col("line").alias("original_line")
    )


def _repair_field(text: Column, field: Field, table: Table) -> Column:
    if field.is_floating:
        amount = F.trim(
            F.regexp_replace(
                F.regexp_replace(text, CURRENCY_SIGN, ""), DECIMAL_COMMA, "$1.$2"
            )
        )
        return F.when(
            parse_float(text).isNull() & parse_float(amount).isNotNull(), amount
        ).otherwise(text)
    if field.is_number:
        return F.regexp_replace(text, MISFORMATTED_INTEGER, "$1")

    def passes_field_rules(value: Column) -> Column:
        return all_of(
            rule.passes(value) for rule in table.rules if rule.column == field.name
        )

    trimmed = F.btrim(text, F.lit(" \t"))
    return F.when(
        ~passes_field_rules(text) & passes_field_rules(trimmed), trimmed
    ).otherwise(text)
