"""Schemas and type codes for the toll road's input and output records."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Values of a record's rec_type.
POSITION_REPORT = 0
BALANCE_REQUEST = 2
EXPENDITURE_REQUEST = 3
TRAVEL_TIME_REQUEST = 4

# Values of an answer's answer_type.
TOLL_NOTIFICATION = 0
ACCIDENT_ALERT = 1
BALANCE_ANSWER = 2
EXPENDITURE_ANSWER = 3

# Road layout: lanes 1 to 3 lie between the two ramps, and each segment is one mile long.
ENTRY_LANE = 0
EXIT_LANE = 4
ASCENDING = 0
DESCENDING = 1
FIRST_SEG = 0
LAST_SEG = 99

# History days count backwards from the day of the run.
RUN_DAY = 0
OLDEST_DAY = 69

# Sentinel for a rolled-up column in a subtotal row.
ALL = -1

ROAD = ("xway", "dir")
SEGMENT = (*ROAD, "seg")
SEGMENT_WINDOW = ("window_end", *SEGMENT)
POSITION_COLUMNS = ("vid", "time_s", *SEGMENT, "lane", "speed")
# Record fields required to compute the four answer types.
ANSWERED_FIELDS = ("rec_type", *POSITION_COLUMNS, "qid", "day_no")
HISTORY_KEY = ("vid", "day_no", "xway")

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RECORD_SCHEMA = _struct(
    rec_type=_INT,
    time_s=_INT,
    vid=_LONG,
    speed=_INT,
    xway=_LONG,
    lane=_INT,
    dir=_INT,
    seg=_INT,
    pos=_INT,
    qid=_LONG,
    s_init=_INT,
    s_end=_INT,
    dow=_INT,
    tod=_INT,
    day_no=_INT,
)
FEED_SCHEMA = StructType([*RECORD_SCHEMA, StructField("arrival_s", _INT)])
HISTORY_SCHEMA = _struct(vid=_LONG, day_no=_INT, xway=_LONG, toll=_INT)
ACCOUNT_SCHEMA = _struct(vid=_LONG, balance=_LONG, last_seg=_INT, quoted_toll=_LONG)
ANSWER_COLUMNS = ("answer_type", "time_s", "vid", "seg", "qid", "lav", "amount")

# Streaming state schemas: ingested rows, and speed aggregates per vehicle, segment and minute.
JOURNAL_SCHEMA = StructType(
    [
        *(FEED_SCHEMA[name] for name in (*ANSWERED_FIELDS, "arrival_s")),
        *_struct(complete_s=_LONG, fault=_TEXT, file_name=_TEXT, line_text=_TEXT),
    ]
)
VEHICLE_MINUTE_SCHEMA = _struct(
    time_s=_LONG,
    xway=_LONG,
    dir=_INT,
    seg=_INT,
    vid=_LONG,
    speed=_LONG,
    n_reports=_LONG,
)

REPORT_ARCHIVE_SCHEMA = _struct(
    line_id=_LONG, file_name=_TEXT, arrival_s=_INT, line_text=_TEXT
)
HISTORY_ARCHIVE_SCHEMA = _struct(line_id=_LONG, file_name=_TEXT, line_text=_TEXT)
