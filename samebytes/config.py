"""Defaults shared by the jobs."""

# Root of the training set inside the file store, and the suffixes a scan keeps.
DEFAULT_ROOT = "/data/trainset"
DEFAULT_SUFFIXES = ("jpg", "png")

# Root of the files that models are tested on.
HOLDOUT_ROOT = "/data/holdout"

# A duplicate group with at least this many members is "hot": its members are
# joined to the group statistics by a broadcast join instead of a shuffle join,
# so no reducer receives a whole hot group. There are at most N / HOT_GROUP_ROWS
# such groups for N files, which bounds the broadcast side.
HOT_GROUP_ROWS = 100_000

# Largest number of rows we allow on the build side of a broadcast join
# (a group-statistics row is about 100-150 bytes, so some 50-75 MB).
MAX_BROADCAST_ROWS = 500_000

# Wire formats of the channels: 8-byte big-endian size keys on the group
# channel, 4-byte big-endian integers on the summary channel.
SUMMARY_KEY = 0
INT32_MAX = 2_147_483_647

# Channel (topic) names.
MANIFEST_TOPIC = "trainset.files.v1"
GROUPS_TOPIC = "trainset.groups.v1"
SUMMARY_TOPIC = "trainset.summary.v1"
