"""Table specs of the seven dumps.

A spec names a table, the dump table holding its raw lines, the XML root tag
of its files and its declared columns in order.  Column kinds:

``STRING``  decoded attribute text, ``''`` when absent
``INT``     strict 32-bit integer, ``-1`` when absent or unparseable
``DATE``    ``yyyy-MM-ddTHH:mm:ss.SSS`` read as UTC, stored as whole epoch days

A DATE column is *required* (absent or invalid rejects the line) or optional
(absent gives null; present but invalid rejects the line).
"""

from __future__ import annotations

from dataclasses import dataclass

STRING = "STRING"
INT = "INT"
DATE = "DATE"


@dataclass(frozen=True)
class Column:
    name: str
    kind: str
    required: bool = True


@dataclass(frozen=True)
class TableSpec:
    name: str          # logical table name, e.g. "postHistory"
    dump: str          # table of raw lines, e.g. "post_history_dump"
    root: str          # root element of the dump files, e.g. "posthistory"
    columns: tuple[Column, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _cols(text: str, optional: tuple[str, ...] = ()) -> tuple[Column, ...]:
    out = []
    for item in text.split(","):
        name, kind = item.split()
        out.append(Column(name, kind, name not in optional))
    return tuple(out)


# Declared columns of each dump, in declaration order.
USERS = TableSpec("users", "users_dump", "users", _cols(
    "Id INT, Reputation INT, CreationDate DATE, DisplayName STRING, EmailHash STRING,"
    " LastAccessDate DATE, WebsiteUrl STRING, Location STRING, Age INT, AboutMe STRING,"
    " Views INT, UpVotes INT, DownVotes INT"))

BADGES = TableSpec("badges", "badges_dump", "badges", _cols(
    "Id INT, UserId INT, Name STRING, Date DATE"))

COMMENTS = TableSpec("comments", "comments_dump", "comments", _cols(
    "Id INT, PostId INT, Score INT, Text STRING, CreationDate DATE, UserId INT"))

POSTS = TableSpec("posts", "posts_dump", "posts", _cols(
    "Id INT, PostTypeId INT, ParentID INT, AcceptedAnswerId INT, CreationDate DATE,"
    " Score INT, ViewCount INT, Body STRING, OwnerUserId INT, LastEditorUserId INT,"
    " LastEditorDisplayName STRING, LastEditDate DATE, LastActivityDate DATE,"
    " CommunityOwnedDate DATE, ClosedDate DATE, Title STRING, Tags STRING,"
    " AnswerCount INT, CommentCount INT, FavoriteCount INT",
    optional=("LastEditDate", "CommunityOwnedDate", "ClosedDate")))

POST_HISTORY = TableSpec("postHistory", "post_history_dump", "posthistory", _cols(
    "Id INT, PostHistoryTypeId INT, PostId INT, RevisionGUID STRING, CreationDate DATE,"
    " UserId INT, UserDisplayName STRING, Comment STRING, Text STRING, CloseReasonId INT"))

POST_LINKS = TableSpec("postLinks", "post_links_dump", "postlinks", _cols(
    "Id INT, CreationDate DATE, PostId INT, RelatedPostId INT, PostLinkTypeId INT"))

VOTES = TableSpec("votes", "votes_dump", "votes", _cols(
    "Id INT, PostId INT, VoteTypeId INT, UserId INT, CreationDate DATE"))

# Catalog order used by reports.
ALL_SPECS: tuple[TableSpec, ...] = (USERS, BADGES, COMMENTS, POSTS, POST_HISTORY, POST_LINKS, VOTES)

SPECS_BY_NAME = {s.name: s for s in ALL_SPECS}
SPECS_BY_DUMP = {s.dump: s for s in ALL_SPECS}

# A narrow posts spec, showing that any column subset and order can be ingested.
POSTS_TITLES = TableSpec("posts", "posts_dump", "posts", _cols(
    "Title STRING, Id INT, CreationDate DATE, Tags STRING"))


def spec_from_ddl(name: str, dump: str, root: str, ddl: str,
                  optional: tuple[str, ...] = ()) -> TableSpec:
    """Build a spec from ``"Name KIND, ..."`` text (KIND in STRING, INT, DATE)."""
    return TableSpec(name, dump, root, _cols(ddl, optional))
