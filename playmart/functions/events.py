"""Event log constants and common filter predicates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col

from playmart.functions.times import is_valid_epoch_millis

# Values of the log's `page` column. Comparisons are exact, so a misspelled page matches none of them.
PLAY_PAGE = "NextSong"
ADVERT_PAGE = "Advert"
UPGRADE_OFFER_PAGE = "UpgradeOffer"
UPGRADE_DONE_PAGE = "UpgradeDone"
CLOSE_ACCOUNT_PAGE = "CloseAccount"

# Values of the log's `level` column.
FREE_LEVEL = "free"
PAID_LEVEL = "paid"

# Columns that identify a track in the log.
TRACK_KEY = ["artist", "song"]


def is_page(page: str) -> Column:
    return col("page") == page


def is_play() -> Column:
    return is_page(PLAY_PAGE)


def all_not_null(*columns: str) -> Column:
    """Return true where all the columns are non-null. An out-of-range `ts` is treated as null."""
    conditions = [col(name).isNotNull() for name in columns]
    return reduce(
        operator.and_, conditions + [is_valid_epoch_millis()] * ("ts" in columns)
    )
