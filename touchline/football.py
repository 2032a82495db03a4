"""Football domain constants shared by the jobs. The operators do not depend on them."""

PLAYER_SEASON_KEY = ("player", "season")
SPELL_KEY = ("player", "season", "squad", "comp")

FIRST_SEASON = 2018
COHORT_SIZE = 8000

# Default schema for published tables and views.
SCHEMA = "football"

# Slugs of the five major leagues in the market source, and their display names.
MAJOR_LEAGUES = {
    "premier-league": "Premier League",
    "serie-a": "Serie A",
    "laliga": "La Liga",
    "bundesliga": "Bundesliga",
    "ligue-1": "Ligue 1",
}

# Two names match when their similarity score (0 to 100) is strictly above this threshold.
MATCH_THRESHOLD = 85

# Legal terms and filler words that appear in official club names but not in squad names.
CLUB_STOP_WORDS = ("Club", "FC", "SC", "Associazione", "Sportiva", "De", "Royal")

# Cleaned official name to squad name, for clubs that fuzzy matching gets wrong. The load job accepts custom aliases.
CLUB_ALIASES = {
    "Harrowmere Wanderers Football": "Hares",
    "Quenvarese 1911": "Qenvara",
    "Athletic Zubrena": "Zubrena Club",
    "1. Dornwelk": "Dörnwalk",
    "Velbrook United Football": "Velbrook Utd",
}

ROLES = ("Goalkeeper", "Defender", "Midfielder", "Forward")
ALL_PLAYERS = "All Players"

# The five performance metrics for each outfield role.
ROLE_METRICS = {
    "Forward": (
        "goals_per_90",
        "assists_per_90",
        "npxg_per90",
        "conv_rate",
        "sca_per90",
    ),
    "Midfielder": (
        "assists_per_90",
        "progressive_passes_per90",
        "pass_accuracy",
        "sca_per90",
        "tackles_per90",
    ),
    "Defender": (
        "tackles_per90",
        "interceptions_per90",
        "clearances_per90",
        "blocks_per90",
        "pass_accuracy",
    ),
}

# Role comparisons exclude the conversion rate, which is undefined for forwards with no shots.
COMPARISON_METRICS = {
    role: tuple(metric for metric in metrics if metric != "conv_rate")
    for role, metrics in ROLE_METRICS.items()
}

# Alternative metric sets: finishing and passing for forwards, and additional cross-role metrics for the others.
ALL_ROUND_METRICS = {
    "Forward": ("goals_per_90", "npxg_per90", "pass_accuracy"),
    "Midfielder": (*ROLE_METRICS["Midfielder"], "goals_per_90", "interceptions_per90"),
    "Defender": (*ROLE_METRICS["Defender"], "progressive_passes_per90"),
}

YOUNG_MAX_AGE = 23
OLDER_MIN_AGE = 30
