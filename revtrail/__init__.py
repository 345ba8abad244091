"""revtrail: revision-history analytics on Spark DataFrames.

A revision history records which item (an article) changed, under which
revision id, and when.  The package reads such histories from a raw feed,
a wide-column cell export or a change stream, answers range, count, top-k
and as-of questions over them, keeps a day-partitioned time index, and
writes results, reports and cell exports.  Every operator takes and
returns DataFrames, so the work is planned by Catalyst and runs on the
cluster; nothing is collected to the driver except small control values.
"""

__version__ = "0.1.0"
