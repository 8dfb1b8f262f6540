"""Plain-text alert messages."""

from pyspark.sql import Column, functions as F

from plantwatch.functions.numeric import two_decimals
from plantwatch.functions.times import SPACE_MICROS

SUBJECT_PREFIX = "[Anomaly alert] "


def _text(col: Column) -> Column:
    return F.coalesce(col, F.lit("null"))


def alert_subject(machine: Column, method: Column) -> Column:
    """'[Anomaly alert] <METHOD> - machine_id: <machine>'."""
    return F.concat(F.lit(SUBJECT_PREFIX), _text(F.upper(method)), F.lit(" - machine_id: "), _text(machine))


def alert_body(machine: Column, method: Column, temperature: Column, humidity: Column, sent_time: Column) -> Column:
    """Five LF-separated lines: method, machine, both measures and the send time."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("method: "), _text(method)),
        F.concat(F.lit("machine_id: "), _text(machine)),
        F.concat(F.lit("temperature: "), two_decimals(temperature)),
        F.concat(F.lit("humidity: "), two_decimals(humidity)),
        F.concat(F.lit("sent_time: "), _text(F.date_format(sent_time, SPACE_MICROS))))
