"""Column-level rules, all as native Spark expressions (no Python per row)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease import rules

# Up to this many alias rules travel as one value; beyond it, callers join the alias table.
MAX_ALIAS_RULES = 10_000


def season_year_part(label: Column, overrides: Mapping[str, int] = rules.SEASON_OVERRIDES) -> Column:
    """The text holding a season label's year: an override, else the text before the first '/'."""
    expr = F.substring_index(label, "/", 1)
    for text, year in reversed(list(overrides.items())):
        expr = F.when(label == F.lit(text), F.lit(str(year))).otherwise(expr)
    return expr


def season_year(label: Column, overrides: Mapping[str, int] = rules.SEASON_OVERRIDES) -> Column:
    """Season year of a label: '2007/08' -> 2008, '2012/13' -> 2012, '2016' -> 2016.

    A label whose year part is not an integer raises (ANSI cast); null stays null.
    """
    return season_year_part(label, overrides).cast("bigint")


def result_code(won_by: Column, codes: Mapping[str, str] = rules.RESULT_CODES) -> Column:
    """Recode a result label ignoring case (not spaces); other labels keep their text."""
    lowered = F.lower(won_by)
    by_code: dict[str, list[str]] = {}
    for label, code in codes.items():
        by_code.setdefault(code, []).append(label)
    expr = won_by
    for code, labels in reversed(list(by_code.items())):
        expr = F.when(lowered.isin(*labels), F.lit(code)).otherwise(expr)
    return expr


def match_margin(margin: Column, missing: int = -1) -> Column:
    """Whole-unit margin: truncated toward zero; a missing margin becomes ``missing``."""
    value = margin.cast("double")
    return F.when(value.isNull() | F.isnan(value), F.lit(missing).cast("bigint")).otherwise(value.cast("bigint"))


def match_day(date_text: Column) -> Column:
    """Midnight of the day written as text (ISO ``YYYY-MM-DD``); null stays null."""
    return date_text.cast("timestamp_ntz")


def roster(players: Column) -> Column:
    """Split a roster text on every comma; elements keep spaces, brackets and quotes."""
    return F.split(players, ",")


def win_flag(team: Column, winner: Column) -> Column:
    """1 when ``team`` is the winner, else 0 (also when either is null)."""
    return F.when(team == winner, F.lit(1)).otherwise(F.lit(0))


def missing_to_null(cell: Column, tokens: Iterable[str] = rules.MISSING_TOKENS) -> Column:
    """Null for an empty cell or a missing-value token; other cells keep their exact text."""
    return F.when((cell == F.lit("")) | cell.isin(*tokens), F.lit(None).cast("string")).otherwise(cell)


def team_rules(aliases: DataFrame, max_rules: int = MAX_ALIAS_RULES) -> Column:
    """A scalar-subquery column: struct of ``alias_map`` (raw_name -> canonical) and
    ``canonical_names`` (distinct canonical names) built from the alias table.

    The table is read at most ``max_rules`` + 1 rows deep and a larger table raises, so the
    value Spark ships to every task has a proven size bound. Both fields come from one
    subquery, computed once per query.
    """
    bounded = aliases.select("raw_name", "canonical").limit(max_rules + 1)
    packed = bounded.agg(
        F.count(F.lit(1)).alias("n"),
        F.map_from_entries(F.collect_list(F.struct("raw_name", "canonical"))).alias("alias_map"),
        F.array_distinct(F.collect_list("canonical")).alias("canonical_names"),
    )
    guarded = F.when(F.col("n") <= max_rules, F.struct("alias_map", "canonical_names")).otherwise(
        F.raise_error(F.lit(f"team_aliases holds more than {max_rules} rules"))
    )
    return packed.select(guarded.alias("rules")).scalar()


def team_alias_map(aliases: DataFrame, max_rules: int = MAX_ALIAS_RULES) -> Column:
    """The alias table as a map raw_name -> canonical (see ``team_rules``)."""
    return team_rules(aliases, max_rules).getField("alias_map")


def canonical_teams(aliases: DataFrame, max_rules: int = MAX_ALIAS_RULES) -> Column:
    """The distinct canonical names as an array (see ``team_rules``)."""
    return team_rules(aliases, max_rules).getField("canonical_names")


def replace_whole_cells(df: DataFrame, mapping: Column, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace every cell whose whole text is a key of ``mapping`` by its value.

    Only string columns are touched (all of them unless ``columns`` is given); substrings,
    other cases and nulls are left as they are. Column order is kept.
    """
    strings = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    chosen = strings if columns is None else strings & set(columns)
    return df.select(*[
        F.coalesce(F.try_element_at(mapping, F.col(c)), F.col(c)).alias(c) if c in chosen else F.col(c)
        for c in df.columns
    ])


def is_known_team(name: Column, canonical_names: Column) -> Column:
    """True when ``name`` is one of the canonical names; null names are not known."""
    return F.coalesce(F.array_contains(canonical_names, name), F.lit(False))
