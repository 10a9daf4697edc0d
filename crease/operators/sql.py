"""Reference SQL stating what each deterministic query returns.

Each constant is DuckDB-compatible SQL over the input tables ``match_rows``, ``ball_rows``
and ``team_aliases`` (registered as views under those names). The Spark operators are
written independently with the DataFrame API; tests run both and compare.
"""

# Canonical name of a cell: the alias table's canonical when the whole text is a raw name.
_FOLD = "coalesce((SELECT a.canonical FROM team_aliases a WHERE a.raw_name = m.{c}), m.{c}) AS {c}"

_STRING_MATCH_COLUMNS = (
    "city", "date", "season", "match_number", "team1", "team2", "venue", "toss_winner",
    "toss_decision", "superover", "winning_team", "won_by", "method", "player_of_the_match",
    "team1_players", "team2_players", "umpire1", "umpire2",
)


def _folded(column: str) -> str:
    return _FOLD.format(c=column)


CANONICAL_MATCHES_SQL = f"""
SELECT m.id, {_folded('city')}, {_folded('date')}, {_folded('season')}, {_folded('match_number')},
       {_folded('team1')}, {_folded('team2')}, {_folded('venue')}, {_folded('toss_winner')},
       {_folded('toss_decision')}, {_folded('superover')}, {_folded('winning_team')}, {_folded('won_by')},
       m.margin, {_folded('method')}, {_folded('player_of_the_match')}, {_folded('team1_players')},
       {_folded('team2_players')}, {_folded('umpire1')}, {_folded('umpire2')}
FROM match_rows m
"""

_KNOWN = "{c} IN (SELECT canonical FROM team_aliases)"
_ALL_KNOWN = " AND ".join(_KNOWN.format(c=c) for c in ("team1", "team2", "toss_winner", "winning_team"))

KNOWN_TEAM_MATCHES_SQL = f"SELECT * FROM ({CANONICAL_MATCHES_SQL}) c WHERE {_ALL_KNOWN}"

_TYPED = """
SELECT id, city, CAST(date AS TIMESTAMP) AS date,
       CASE season WHEN '2007/08' THEN 2008 WHEN '2009/10' THEN 2010 WHEN '2020/2021' THEN 2020
            ELSE CAST(split_part(season, '/', 1) AS BIGINT) END AS season,
       match_number, team1, team2, venue, toss_winner, toss_decision, superover, winning_team,
       CASE WHEN lower(won_by) IN ('run', 'runs') THEN 'batting_1'
            WHEN lower(won_by) IN ('wicket', 'wickets') THEN 'batting_2' ELSE won_by END AS won_by,
       CASE WHEN margin IS NULL OR isnan(margin) THEN -1 ELSE CAST(trunc(margin) AS BIGINT) END AS margin,
       method, player_of_the_match,
       string_split(team1_players, ',') AS team1_players,
       string_split(team2_players, ',') AS team2_players,
       umpire1, umpire2
FROM match_rows
"""

_TYPED_FOLD = "coalesce((SELECT a.canonical FROM team_aliases a WHERE a.raw_name = t.{c}), t.{c}) AS {c}"


def _tfold(column: str) -> str:
    return _TYPED_FOLD.format(c=column)


CLEAN_MATCHES_SQL = f"""
SELECT * FROM (
  SELECT t.id, {_tfold('city')}, t.date, t.season, {_tfold('match_number')}, {_tfold('team1')},
         {_tfold('team2')}, {_tfold('venue')}, {_tfold('toss_winner')}, {_tfold('toss_decision')},
         {_tfold('superover')}, {_tfold('winning_team')}, {_tfold('won_by')}, t.margin, {_tfold('method')},
         {_tfold('player_of_the_match')}, t.team1_players, t.team2_players, {_tfold('umpire1')},
         {_tfold('umpire2')}
  FROM ({_TYPED}) t
) c
WHERE {_ALL_KNOWN}
"""

CLEAN_DELIVERIES_SQL = """
SELECT * FROM ball_rows
WHERE id IS NOT NULL AND innings IS NOT NULL AND overs IS NOT NULL AND ball_number IS NOT NULL
  AND batter IS NOT NULL AND bowler IS NOT NULL AND non_striker IS NOT NULL
  AND batsman_run IS NOT NULL AND total_run IS NOT NULL AND is_wicket_delivery IS NOT NULL
"""

_CLEAN = f"WITH cm AS ({CLEAN_MATCHES_SQL}), cd AS ({CLEAN_DELIVERIES_SQL})"

CLEANSING_AUDIT_SQL = f"""
{_CLEAN}
SELECT 'matches' AS dataset, (SELECT count(*) FROM match_rows) AS rows_before, (SELECT count(*) FROM cm) AS rows_after
UNION ALL
SELECT 'deliveries', (SELECT count(*) FROM ball_rows), (SELECT count(*) FROM cd)
"""

REJECTED_MATCHES_SQL = f"""
SELECT id,
       CASE WHEN NOT coalesce({_KNOWN.format(c='team1')}, false) THEN 'team1'
            WHEN NOT coalesce({_KNOWN.format(c='team2')}, false) THEN 'team2'
            WHEN NOT coalesce({_KNOWN.format(c='toss_winner')}, false) THEN 'toss_winner'
            ELSE 'winning_team' END AS field,
       CASE WHEN NOT coalesce({_KNOWN.format(c='team1')}, false) THEN team1
            WHEN NOT coalesce({_KNOWN.format(c='team2')}, false) THEN team2
            WHEN NOT coalesce({_KNOWN.format(c='toss_winner')}, false) THEN toss_winner
            ELSE winning_team END AS value
FROM ({CANONICAL_MATCHES_SQL}) c
WHERE NOT coalesce({_ALL_KNOWN}, false)
"""

_REQUIRED = ("id", "innings", "overs", "ball_number", "batter", "bowler", "non_striker",
             "batsman_run", "total_run", "is_wicket_delivery")

REJECTED_DELIVERIES_SQL = f"""
SELECT id, innings, overs, ball_number,
       list_filter([{', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _REQUIRED)}], lambda x: x IS NOT NULL) AS missing
FROM ball_rows
WHERE {' OR '.join(f'{c} IS NULL' for c in _REQUIRED)}
"""

SEASON_LABEL_MAP_SQL = """
SELECT season AS season_label,
       CASE season WHEN '2007/08' THEN 2008 WHEN '2009/10' THEN 2010 WHEN '2020/2021' THEN 2020
            ELSE CAST(split_part(season, '/', 1) AS BIGINT) END AS season,
       count(*) AS matches
FROM match_rows GROUP BY season
"""

RESULT_LABEL_MAP_SQL = """
SELECT won_by,
       CASE WHEN lower(won_by) IN ('run', 'runs') THEN 'batting_1'
            WHEN lower(won_by) IN ('wicket', 'wickets') THEN 'batting_2' ELSE won_by END AS won_by_code,
       count(*) AS matches
FROM match_rows GROUP BY won_by
"""

MATCH_ROSTERS_SQL = f"""
{_CLEAN}
SELECT id, season, 1 AS slot, team1 AS team, CAST(p.pos AS INTEGER) AS position, p.player
FROM cm, LATERAL (SELECT unnest(generate_series(1, len(cm.team1_players))) AS pos,
                         unnest(cm.team1_players) AS player) p
UNION ALL
SELECT id, season, 2 AS slot, team2 AS team, CAST(p.pos AS INTEGER) AS position, p.player
FROM cm, LATERAL (SELECT unnest(generate_series(1, len(cm.team2_players))) AS pos,
                         unnest(cm.team2_players) AS player) p
"""

DELIVERIES_WITH_SEASON_SQL = f"""
{_CLEAN}
SELECT d.id, d.batter, d.batsman_run, d.bowler, d.is_wicket_delivery, d.dismissal_type, m.season
FROM cd d JOIN cm m ON d.id = m.id
"""

SEASON_DELIVERIES_JOIN_SQL = f"""
{_CLEAN}
SELECT d.id, d.batter, d.batsman_run, d.bowler, d.is_wicket_delivery, d.dismissal_type, m.season
FROM cd d JOIN cm m ON d.id = m.id AND m.season = 2016
"""

SEASON_DELIVERIES_SEMI_SQL = f"""
{_CLEAN}
SELECT * FROM cd WHERE id IN (SELECT id FROM cm WHERE season = 2016)
"""

SEASON_DELIVERY_COUNT_SQL = f"""
{_CLEAN}
SELECT count(*) AS deliveries FROM cd WHERE id IN (SELECT id FROM cm WHERE season = 2016)
"""

SEASON_DELIVERY_COUNT_JOIN_SQL = f"""
{_CLEAN}
SELECT count(*) AS deliveries FROM cd d JOIN cm m ON d.id = m.id AND m.season = 2016
"""

SLOT_SEASON_RECORDS_SQL = f"""
{_CLEAN}
SELECT 1 AS slot, team1 AS team, season, count(*) AS matches_played,
       CAST(sum(CASE WHEN winning_team = team1 THEN 1 ELSE 0 END) AS BIGINT) AS matches_won
FROM cm GROUP BY team1, season
UNION ALL
SELECT 2 AS slot, team2 AS team, season, count(*) AS matches_played,
       CAST(sum(CASE WHEN winning_team = team2 THEN 1 ELSE 0 END) AS BIGINT) AS matches_won
FROM cm GROUP BY team2, season
"""

TEAM_SEASON_STATS_SQL = f"""
SELECT team, season, CAST(sum(matches_played) AS BIGINT) AS matches_played,
       CAST(sum(matches_won) AS BIGINT) AS matches_won
FROM ({SLOT_SEASON_RECORDS_SQL}) s
GROUP BY team, season
ORDER BY season ASC NULLS FIRST, team
"""

BATTING_SEASON_STATS_SQL = f"""
{_CLEAN}
SELECT m.season, d.batter, CAST(sum(d.batsman_run) AS BIGINT) AS runs
FROM cd d JOIN cm m ON d.id = m.id
GROUP BY m.season, d.batter
ORDER BY m.season DESC NULLS LAST, runs DESC, d.batter
"""

BOWLING_SEASON_STATS_SQL = f"""
{_CLEAN}
SELECT m.season, d.bowler, CAST(sum(d.is_wicket_delivery) AS BIGINT) AS wickets
FROM cd d JOIN cm m ON d.id = m.id
WHERE d.dismissal_type IS NOT NULL AND d.dismissal_type <> 'run out'
GROUP BY m.season, d.bowler
ORDER BY m.season DESC NULLS LAST, wickets DESC, d.bowler
"""

MATCHES_PER_VENUE_SQL = f"""
{_CLEAN}
SELECT venue, count(*) AS matches FROM cm GROUP BY venue
"""

VENUE_SEASON_MATCHES_SQL = f"""
{_CLEAN}
SELECT venue, season, count(*) AS matches FROM cm GROUP BY venue, season
"""

RESULT_SHARE_SQL = f"""
{_CLEAN}
SELECT won_by, count(*) AS matches, CAST(100.0 * count(*) AS DOUBLE) / (SELECT count(*) FROM cm) AS pct
FROM cm GROUP BY won_by
"""

TEAM_ALL_TIME_SQL = f"""
SELECT team, CAST(sum(matches_played) AS BIGINT) AS matches_played,
       CAST(sum(matches_won) AS BIGINT) AS matches_won
FROM ({SLOT_SEASON_RECORDS_SQL}) s
GROUP BY team
"""

_BATTING = f"""
{_CLEAN}, bs AS (
  SELECT m.season, d.batter, CAST(sum(d.batsman_run) AS BIGINT) AS runs
  FROM cd d JOIN cm m ON d.id = m.id GROUP BY m.season, d.batter
), recent AS (
  SELECT * FROM bs WHERE season > (SELECT max(season) FROM bs) - 10
), top AS (
  SELECT batter, CAST(sum(runs) AS BIGINT) AS runs FROM recent GROUP BY batter
  ORDER BY runs DESC, batter LIMIT 5
)
"""

RECENT_BATTING_SQL = f"{_BATTING} SELECT season, batter, runs FROM recent"

TOP_BATTERS_SQL = f"{_BATTING} SELECT batter, runs FROM top"

SELECTED_BATTERS_SQL = f"{_BATTING} SELECT season, batter, runs FROM recent WHERE batter IN (SELECT batter FROM top)"

SEASON_CONTROL_TOTALS_SQL = f"""
{_CLEAN}, pairs AS (
  SELECT m.season, d.batter, d.batsman_run,
         CASE WHEN d.dismissal_type IS NOT NULL AND d.dismissal_type <> 'run out'
              THEN d.is_wicket_delivery ELSE 0 END AS wickets
  FROM cd d JOIN cm m ON d.id = m.id
), t AS (
  SELECT season, count(*) AS deliveries, CAST(sum(batsman_run) AS BIGINT) AS runs,
         CAST(sum(wickets) AS BIGINT) AS wickets, count(DISTINCT batter) AS batters
  FROM pairs GROUP BY season
), s AS (SELECT season, count(*) AS matches FROM cm GROUP BY season)
SELECT s.season, s.matches, coalesce(t.deliveries, 0) AS deliveries, coalesce(t.runs, 0) AS runs,
       coalesce(t.wickets, 0) AS wickets, coalesce(t.batters, 0) AS batters
FROM s LEFT JOIN t ON s.season IS NOT DISTINCT FROM t.season
"""

DUPLICATE_MATCH_IDS_SQL = """
SELECT id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM match_rows GROUP BY ALL) v
GROUP BY id HAVING sum(n) >= 2
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT id, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM (SELECT *, count(*) AS n FROM ball_rows GROUP BY ALL) g
WHERE n > 1 GROUP BY id
"""

ORPHAN_DELIVERIES_SQL = f"""
{_CLEAN}
SELECT id, count(*) AS deliveries,
       CASE WHEN id IN (SELECT id FROM match_rows) THEN 'dropped' ELSE 'missing' END AS reason
FROM cd WHERE id NOT IN (SELECT id FROM cm)
GROUP BY id
"""

DELIVERY_DOMAIN_VIOLATIONS_SQL = """
SELECT id, innings, overs, ball_number, 'innings' AS rule FROM ball_rows WHERE innings NOT BETWEEN 1 AND 4
UNION ALL
SELECT id, innings, overs, ball_number, 'overs' FROM ball_rows WHERE overs NOT BETWEEN 0 AND 19
UNION ALL
SELECT id, innings, overs, ball_number, 'batsman_run' FROM ball_rows WHERE batsman_run NOT BETWEEN 0 AND 6
UNION ALL
SELECT id, innings, overs, ball_number, 'flag' FROM ball_rows
WHERE coalesce(non_boundary NOT IN (0, 1), false) OR coalesce(is_wicket_delivery NOT IN (0, 1), false)
UNION ALL
SELECT id, innings, overs, ball_number, 'total_run' FROM ball_rows WHERE total_run <> batsman_run + extras_run
UNION ALL
SELECT id, innings, overs, ball_number, 'wicket_detail' FROM ball_rows
WHERE (is_wicket_delivery = 1 AND dismissal_type IS NULL) OR (is_wicket_delivery = 0 AND dismissal_type IS NOT NULL)
"""

UNKNOWN_TEAM_NAMES_SQL = """
WITH cells AS (
  SELECT team1 AS name, 'team1' AS "column" FROM match_rows
  UNION ALL SELECT team2, 'team2' FROM match_rows
  UNION ALL SELECT toss_winner, 'toss_winner' FROM match_rows
  UNION ALL SELECT winning_team, 'winning_team' FROM match_rows
)
SELECT name, "column", count(*) AS rows FROM cells
WHERE name IS NOT NULL
  AND name NOT IN (SELECT raw_name FROM team_aliases)
  AND name NOT IN (SELECT canonical FROM team_aliases)
GROUP BY name, "column"
"""

TEAM1_SEASON_RECORD_SQL = f"""
{_CLEAN}
SELECT team1 AS team, season, count(*) AS matches_played,
       CAST(sum(CASE WHEN winning_team = team1 THEN 1 ELSE 0 END) AS BIGINT) AS matches_won
FROM cm GROUP BY team1, season
"""

TEAM2_SEASON_RECORD_SQL = f"""
{_CLEAN}
SELECT team2 AS team, season, count(*) AS matches_played,
       CAST(sum(CASE WHEN winning_team = team2 THEN 1 ELSE 0 END) AS BIGINT) AS matches_won
FROM cm GROUP BY team2, season
"""

CREDITED_WICKET_PAIRS_SQL = f"""
{_CLEAN}
SELECT d.id, d.batter, d.batsman_run, d.bowler, d.is_wicket_delivery, d.dismissal_type, m.season
FROM cd d JOIN cm m ON d.id = m.id
WHERE d.dismissal_type IS NOT NULL AND d.dismissal_type <> 'run out'
"""

SEASON_MATCHES_SQL = f"""
{_CLEAN}
SELECT * FROM cm WHERE season = 2016
"""

MATCH_SCORECARDS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({CLEAN_DELIVERIES_SQL})),
seen AS (
    SELECT id, innings, overs, ball_number, 0 AS role, batter AS player FROM d
    UNION ALL SELECT id, innings, overs, ball_number, 1, non_striker FROM d
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY id, innings, player ORDER BY overs, ball_number, role) AS nth FROM seen
), players AS (
    SELECT id, innings, player, row_number() OVER (PARTITION BY id, innings ORDER BY overs, ball_number, role, player) AS position
    FROM placed WHERE nth = 1
), bat AS (
    SELECT id, innings, batter AS player, sum(batsman_run) AS runs, count(*) FILTER (extra_type IS DISTINCT FROM 'wides') AS balls,
           count(*) FILTER (batsman_run = 4 AND non_boundary IS DISTINCT FROM 1) AS fours,
           count(*) FILTER (batsman_run = 6 AND non_boundary IS DISTINCT FROM 1) AS sixes
    FROM d GROUP BY ALL
), outs AS (
    SELECT id, innings, player_out AS player, dismissal_type, bowler,
           row_number() OVER (PARTITION BY id, innings, player_out
                              ORDER BY overs DESC, ball_number DESC, dismissal_type NULLS LAST, bowler) AS nth
    FROM d WHERE player_out IS NOT NULL
)
SELECT p.id, p.innings, CAST(p.position AS INTEGER) AS position, p.player,
       CAST(coalesce(b.runs, 0) AS BIGINT) AS runs, coalesce(b.balls, 0) AS balls, coalesce(b.fours, 0) AS fours, coalesce(b.sixes, 0) AS sixes,
       o.dismissal_type AS dismissal, o.bowler
FROM players p
LEFT JOIN bat b USING (id, innings, player)
LEFT JOIN (SELECT * FROM outs WHERE nth = 1) o USING (id, innings, player)
"""

SEASON_STANDINGS_SQL = f"""
{_CLEAN}, d AS (SELECT DISTINCT * FROM cd WHERE innings IN (1, 2)),
m AS (SELECT DISTINCT id, season, team1, team2, winning_team FROM cm WHERE team1 <> team2),
sides AS (
    SELECT id, season, winning_team, team1 AS team, team2 AS opponent FROM m
    UNION ALL SELECT id, season, winning_team, team2, team1 FROM m
), s AS (
    SELECT d.id, coalesce(a.canonical, d.batting_team) AS side, sum(total_run) AS runs,
           count(*) FILTER (extra_type IS NULL OR extra_type NOT IN ('wides', 'noballs')) AS balls
    FROM d LEFT JOIN team_aliases a ON a.raw_name = d.batting_team GROUP BY ALL
), t AS (
    SELECT x.season, x.team, count(*) AS played, count(*) FILTER (x.winning_team = x.team) AS won,
           sum(f.runs) AS runs, sum(f.balls) AS balls, sum(g.runs) AS runs_against, sum(g.balls) AS balls_against
    FROM sides x LEFT JOIN s f ON f.id = x.id AND f.side = x.team LEFT JOIN s g ON g.id = x.id AND g.side = x.opponent
    GROUP BY ALL
), r AS (
    SELECT *, CASE WHEN balls > 0 AND balls_against > 0 THEN 6.0::DOUBLE * runs / balls - 6.0::DOUBLE * runs_against / balls_against END AS net_run_rate FROM t
)
SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY won DESC, net_run_rate DESC NULLS LAST, team) AS INTEGER) AS rank,
       team, played, won, played - won AS lost, net_run_rate
FROM r
"""

PLAYER_SEASON_FIGURES_SQL = f"""
{_CLEAN}, p AS (SELECT * FROM (SELECT DISTINCT * FROM cd) d JOIN (SELECT DISTINCT id, season FROM cm) m USING (id)),
x AS (
    SELECT season, batter AS player, batsman_run AS runs, CAST(extra_type IS DISTINCT FROM 'wides' AS INTEGER) AS faced,
           0 AS outs, 0 AS bowled, 0 AS conceded, 0 AS wickets FROM p
    UNION ALL
    SELECT season, player_out, 0, 0, CAST(dismissal_type IS DISTINCT FROM 'retired hurt' AS INTEGER), 0, 0, 0 FROM p WHERE player_out IS NOT NULL
    UNION ALL
    SELECT season, bowler, 0, 0, 0, CAST(coalesce(extra_type, '') NOT IN ('wides', 'noballs') AS INTEGER),
           CASE WHEN coalesce(extra_type, '') IN ('wides', 'noballs') THEN total_run ELSE batsman_run END,
           CASE WHEN dismissal_type <> 'run out' THEN is_wicket_delivery ELSE 0 END FROM p WHERE bowler IS NOT NULL
), t AS (
    SELECT season, player, CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(faced) AS BIGINT) AS balls_faced, CAST(sum(outs) AS BIGINT) AS outs,
           CAST(sum(bowled) AS BIGINT) AS balls_bowled, CAST(sum(conceded) AS BIGINT) AS runs_conceded, CAST(sum(wickets) AS BIGINT) AS wickets
    FROM x GROUP BY ALL
)
SELECT season, player, runs, balls_faced, outs, runs / nullif(outs, 0) AS average, 100 * runs / nullif(balls_faced, 0) AS strike_rate,
       balls_bowled, runs_conceded, wickets, 6 * runs_conceded / nullif(balls_bowled, 0) AS economy
FROM t
"""

BATTER_BOWLER_MATCHUPS_SQL = f"""
{_CLEAN}
SELECT batter, bowler, count(*) FILTER (extra_type IS DISTINCT FROM 'wides') AS balls, CAST(sum(batsman_run) AS BIGINT) AS runs,
       count(*) FILTER (is_wicket_delivery = 1 AND player_out = batter AND dismissal_type <> 'run out') AS dismissals
FROM (SELECT DISTINCT * FROM cd) WHERE id IN (SELECT id FROM cm) GROUP BY ALL
"""

PLAYER_IMPACT_SQL = f"""
{_CLEAN}, d AS (SELECT DISTINCT * FROM cd WHERE innings IN (1, 2) AND id IN (SELECT id FROM cm)),
s AS (
    SELECT *, coalesce(sum(is_wicket_delivery) OVER (PARTITION BY id, innings ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lost,
           sum(total_run) OVER (PARTITION BY id, innings ORDER BY place RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rest
    FROM (SELECT *, overs * 1000 + ball_number AS place FROM d)
), v AS (SELECT innings, place, lost, avg(rest) AS value FROM s GROUP BY ALL),
b AS (
    SELECT id, innings, place, value, lead(value, 1, 0) OVER (PARTITION BY id, innings ORDER BY place) AS next
    FROM (SELECT DISTINCT id, innings, place, lost FROM s) JOIN v USING (innings, place, lost)
), i AS (
    SELECT m.season, s.batter, s.bowler, s.total_run - b.value + b.next AS impact
    FROM s JOIN b USING (id, innings, place) JOIN (SELECT DISTINCT id, season FROM cm) m USING (id)
)
SELECT season, 'batter' AS role, batter AS player, count(*) AS balls, sum(impact) AS impact FROM i GROUP BY ALL
UNION ALL SELECT season, 'bowler', bowler, count(*), sum(impact) FROM i GROUP BY ALL
"""

INNINGS_SCORES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({CLEAN_DELIVERIES_SQL})),
s AS (
    SELECT id, innings, min(batting_team) AS team, CAST(sum(total_run) AS BIGINT) AS runs,
           count(*) FILTER (is_wicket_delivery = 1 AND dismissal_type IS DISTINCT FROM 'retired hurt') AS wickets,
           count(*) FILTER (extra_type IS NULL OR extra_type NOT IN ('wides', 'noballs')) AS balls, max(overs) AS last_over
    FROM d GROUP BY ALL
)
SELECT s.id, s.innings, s.team, s.runs, s.wickets, s.balls, s.last_over,
       (SELECT max(ball_number) FROM d WHERE d.id = s.id AND d.innings = s.innings AND d.overs = s.last_over) AS last_ball,
       f.runs + 1 AS target
FROM s LEFT JOIN s f ON f.id = s.id AND f.innings = s.innings - 1 AND s.innings IN (2, 4)
"""
