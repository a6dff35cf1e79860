-- For each `member` of the relation `links`, the lowest member that a chain of links reaches.
WITH RECURSIVE edges AS (
    SELECT DISTINCT a.member, b.member AS neighbour FROM links AS a JOIN links AS b USING (link)
),
reached (member, other) AS (
    SELECT member, member FROM links
    UNION
    SELECT reached.member, neighbour FROM reached JOIN edges ON edges.member = reached.other
)
SELECT member, min(other) AS root FROM reached GROUP BY member
