"""Column expressions shared by cleansing, validation and statistics."""

from crease.functions.columns import (
    MAX_ALIAS_RULES,
    canonical_teams,
    is_known_team,
    match_margin,
    match_day,
    missing_to_null,
    replace_whole_cells,
    result_code,
    roster,
    season_year,
    season_year_part,
    team_alias_map,
    team_rules,
    win_flag,
)

__all__ = [
    "MAX_ALIAS_RULES",
    "canonical_teams",
    "is_known_team",
    "match_margin",
    "match_day",
    "missing_to_null",
    "replace_whole_cells",
    "result_code",
    "roster",
    "season_year",
    "season_year_part",
    "team_alias_map",
    "team_rules",
    "win_flag",
]
