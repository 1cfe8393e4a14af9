"""DuckDB reference queries for the club jobs."""

PRICED_BOOKINGS = """
priced AS (
    SELECT bookid, facid, memid, starttime, facility_name,
           firstname || ' ' || surname AS member_name,
           slots * if(memid = 0, guestcost, membercost) AS cost
    FROM (SELECT DISTINCT * FROM club_bookings)
    JOIN club_facilities USING (facid) JOIN club_members USING (memid))
"""

FACILITY_FEES = """
SELECT facid, facility_name, membercost, monthlymaintenance,
       coalesce(membercost > 0 AND NOT isnan(membercost), false) AS charges_members,
       coalesce(charges_members AND 5 * membercost < monthlymaintenance, false) AS low_fee,
       if(monthlymaintenance > 100, 'Expensive', 'Cheap') AS upkeep_class,
       facid IN (1, 5) AS is_requested,
       count(*) FILTER (membercost = 0) OVER () AS free_facilities
FROM club_facilities
"""

NEWEST_MEMBERS = """
SELECT memid, firstname, surname, joindate FROM club_members
WHERE joindate = (SELECT max(joindate) FROM club_members)
"""

TENNIS_PLAYERS = f"""
WITH {PRICED_BOOKINGS}
SELECT DISTINCT memid, facid, member_name, facility_name FROM priced
WHERE memid <> 0 AND contains(facility_name, 'Tennis Court')
"""

COSTLY_BOOKINGS = f"""
WITH {PRICED_BOOKINGS}
SELECT bookid, facility_name, member_name, cost FROM priced
WHERE starttime::DATE = DATE '2012-09-14' AND cost > 30 AND NOT isnan(cost)
"""

FACILITY_REVENUE = f"""
WITH {PRICED_BOOKINGS}
SELECT facid, facility_name, count(*) AS bookings, sum(cost) AS revenue,
       round(sum(cost), 2) < 1000 AS is_low
FROM priced WHERE NOT isnan(cost) GROUP BY facid, facility_name
"""

LOW_REVENUE_FACILITIES = f"""
SELECT facid, f.facility_name, coalesce(r.revenue, 0) AS revenue
FROM club_facilities f LEFT JOIN ({FACILITY_REVENUE}) r USING (facid) WHERE is_low IS NOT FALSE
"""
