"""Column lists of the event model, declared once.

Snake-case names are used everywhere in DataFrames; the camelCase JSON
names appear only on the wire (the match log and the push payloads).
"""

from __future__ import annotations

# The twenty match event fields in wire order: (JSON name, column name, kind).
# kind 'text' = required string, 'season' = required integer,
# 'goals' = optional integer, 'result' = optional string, 'price' = optional number.
EVENT_FIELDS = [
    ("eventId", "event_id", "text"),
    ("matchDate", "match_date", "text"),
    ("matchTime", "match_time", "text"),
    ("season", "season", "season"),
    ("country", "country", "text"),
    ("league", "league", "text"),
    ("homeTeam", "home_team", "text"),
    ("awayTeam", "away_team", "text"),
    ("homeGoals", "home_goals", "goals"),
    ("awayGoals", "away_goals", "goals"),
    ("result", "result", "result"),
    ("oddsPinnacleHome", "odds_pinnacle_home", "price"),
    ("oddsPinnacleDraw", "odds_pinnacle_draw", "price"),
    ("oddsPinnacleAway", "odds_pinnacle_away", "price"),
    ("oddsMaxHome", "odds_max_home", "price"),
    ("oddsMaxDraw", "odds_max_draw", "price"),
    ("oddsMaxAway", "odds_max_away", "price"),
    ("oddsAvgHome", "odds_avg_home", "price"),
    ("oddsAvgDraw", "odds_avg_draw", "price"),
    ("oddsAvgAway", "odds_avg_away", "price"),
]

EVENT_COLUMNS = [c for _, c, _ in EVENT_FIELDS]
ODDS_COLUMNS = [c for _, c, k in EVENT_FIELDS if k == "price"]
PINNACLE = ["odds_pinnacle_home", "odds_pinnacle_draw", "odds_pinnacle_away"]
AVERAGE = ["odds_avg_home", "odds_avg_draw", "odds_avg_away"]
MAXIMUM = ["odds_max_home", "odds_max_draw", "odds_max_away"]

LOG_POSITION = ["log_partition", "log_offset"]

# The six running counters of the team_stats feature view, in model order.
COUNTERS = ["matches_played", "wins", "draws", "losses", "goals_for", "goals_against"]

# Decoded event columns in output order.
DECODED_COLUMNS = LOG_POSITION + [
    "event_id", "match_date", "match_time", "season", "country", "league",
    "home_team", "away_team", "home_goals", "away_goals", "result",
] + ODDS_COLUMNS + ["event_timestamp"]

MATCHES_COLUMNS = [
    "event_id", "event_timestamp", "home_team", "away_team", "home_goals",
    "away_goals", "result",
] + PINNACLE + AVERAGE

# The 19 header names of the history CSV exports, mapped to event columns.
CSV_HEADER = [
    ("Country", "country"), ("League", "league"), ("Season", "season"),
    ("Date", "date"), ("Time", "time"), ("Home", "home"), ("Away", "away"),
    ("HG", "hg"), ("AG", "ag"), ("Res", "res"),
    ("PSCH", "psch"), ("PSCD", "pscd"), ("PSCA", "psca"),
    ("MaxCH", "maxch"), ("MaxCD", "maxcd"), ("MaxCA", "maxca"),
    ("AvgCH", "avgch"), ("AvgCD", "avgcd"), ("AvgCA", "avgca"),
]
CSV_FIELDS = [c for _, c in CSV_HEADER]

# Match-result model inputs, in model order.
MATCH_FEATURES = (
    [f"home_{c}" for c in COUNTERS] + [f"away_{c}" for c in COUNTERS] + PINNACLE
)

# Form-and-odds model inputs, in model order.
FORM_FEATURES = (
    [f"{b}_prob_{o}" for b in ("ps", "avg", "max") for o in ("h", "d", "a")]
    + [f"{s}_roll_{m}" for s in ("home", "away") for m in ("pts", "gf", "ga")]
    + [f"form_{m}_diff" for m in ("pts", "gf", "ga")]
)
