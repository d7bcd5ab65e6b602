"""Column names and placeholder values shared across the library."""

USER = "msno"
SONG = "song_id"
ARTIST = "artist_name"
LABEL = "target"

# Contiguous 0-based position in the log. Plays have no event time, so this is the only time ordering.
SEQ = "seq"

# Composite key of a play in the union of labelled and unlabelled plays.
PLAY_KEY = ("is_train", "row_id")

# Where in the app a play was started.
SOURCES = ("source_system_tab", "source_screen_name", "source_type")

MEMBER_CATEGORIES = ("city", "gender", "registered_via")
MEMBER_DATES = ("registration_init_time", "expiration_date")
CREDITS = (ARTIST, "composer", "lyricist")
GENRE_SLOTS = ("first_genre_id", "second_genre_id", "third_genre_id")

# Missing-value placeholders: NAN_TEXT for tree model features, UNKNOWN_TEXT for neural network inputs.
NAN_TEXT = "nan"
UNKNOWN_TEXT = "unknown"


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
