"""League rules and data-format constants used by cleansing and validation.

Team naming rules are not here: they come from the ``team_aliases`` table so that new
franchises need no code change.
"""

# Season labels whose year is not the text before the first '/': label -> season year.
SEASON_OVERRIDES = {"2007/08": 2008, "2009/10": 2010, "2020/2021": 2020}

# Result labels, compared case-insensitively (no trimming), and the code each one becomes.
# Runs: the side batting first won; wickets: the side batting second won.
RESULT_CODES = {"run": "batting_1", "runs": "batting_1", "wicket": "batting_2", "wickets": "batting_2"}

# Cell texts that mean "missing" in landed CSV files (an empty cell is missing too).
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# A delivery lacking any of these fields is dropped by cleansing.
REQUIRED_DELIVERY_FIELDS = (
    "id", "innings", "overs", "ball_number", "batter", "bowler", "non_striker",
    "batsman_run", "total_run", "is_wicket_delivery",
)

# Dismissals not credited to the bowler (exact text).
EXCLUDED_DISMISSALS = ("run out",)

# Columns that must hold a known canonical team for a match to be kept.
TEAM_FIELDS = ("team1", "team2", "toss_winner", "winning_team")

# Documented value domains of deliveries (inclusive bounds).
INNINGS_RANGE = (1, 4)
OVERS_RANGE = (0, 19)
BATSMAN_RUN_RANGE = (0, 6)

# Landed file kinds with a fixed layout; any other kind is stored as it arrives.
MATCH_KIND = "match"
BALL_KIND = "ball"
