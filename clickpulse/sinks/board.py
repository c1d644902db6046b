"""The course board: one line per course from two metric tables that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sinks.versioned import VersionedTable


class CourseBoard:
    """Active users and played time per course and partition, and the board made of both.

    A refresh writes all three tables under one number, the board last.  Readers take
    the number from the board, so a refresh that stops half way changes nothing for them
    and the next one gets a higher number.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.users = VersionedTable(spark, f"{path}/active_users_in_course")
        self.played = VersionedTable(spark, f"{path}/course_played_time")
        self.board = VersionedTable(spark, f"{path}/board")

    def refresh(self, users: DataFrame, played: DataFrame) -> int:
        """Write new contents of both tables and publish the board from what was written."""
        number = max(table.next_version() for table in (self.users, self.played, self.board))
        self.users.write(users, number)
        self.played.write(played, number)
        self.board.write(course_lines(self.users.read(number), self.played.read(number)), number)
        return number

    def lines(self) -> DataFrame | None:
        """The newest published board; None before the first."""
        return self.board.read()

    def tables(self) -> tuple[DataFrame, DataFrame] | None:
        """The two tables that the newest board was made from."""
        number = self.board.latest_version()
        return None if number is None else (self.users.read(number), self.played.read(number))


def course_lines(users: DataFrame, played: DataFrame) -> DataFrame:
    """Both values of each course, added up over its partitions, with the newest window of each.

    A value that no partition has stays null.
    """
    user_sums = users.groupBy("course_id").agg(F.sum("user_count").alias("user_count"), F.max("window_end").alias("users_window_end"))
    played_sums = played.groupBy("course_id").agg(F.sum("play_time").alias("play_time"), F.max("window_end").alias("play_window_end"))
    joined = user_sums.join(played_sums, "course_id", "full_outer")
    return joined.select("course_id", "user_count", "play_time", "users_window_end", "play_window_end")
