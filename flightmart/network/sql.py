"""DuckDB reference queries for the network jobs, each named after its job."""

from flightmart.sql_fragments import IS_VALID_ROUTE, TIMED_FLIGHTS

FLIGHT_CONNECTIONS = f"""
    WITH timed AS {TIMED_FLIGHTS}, boarding_days AS (
        SELECT *, unnest(list_distinct([
            (arrives + INTERVAL 45 MINUTE)::DATE, (arrives + INTERVAL 240 MINUTE)::DATE
        ])) AS boarding_day
        FROM timed
    )
    SELECT a.id_vuelo, count(b.id_vuelo) AS connections,
           coalesce(sum(b.capacidad), 0)::BIGINT AS onward_seats,
           first(b.id_vuelo ORDER BY b.departs NULLS LAST, b.id_vuelo) AS first_connection
    FROM boarding_days a LEFT JOIN timed b
      ON b.origen = a.destino AND b.fecha_salida = a.boarding_day AND b.destino <> a.origen
     AND b.departs BETWEEN a.arrives + INTERVAL 45 MINUTE AND a.arrives + INTERVAL 240 MINUTE
    GROUP BY a.id_vuelo
"""

CUSTOMER_JOURNEYS = f"""
    WITH legs AS (
        SELECT *, origen = lag(destino) OVER itinerary
                  AND date_diff('minute', lag(arrives) OVER itinerary, departs) BETWEEN 0 AND 360
                  AS continues
        FROM (SELECT DISTINCT id_cliente, id_vuelo FROM reservas WHERE id_cliente IS NOT NULL)
        JOIN {TIMED_FLIGHTS} USING (id_vuelo)
        WINDOW itinerary AS (PARTITION BY id_cliente ORDER BY departs, id_vuelo)
    ), numbered AS (
        SELECT *, count_if(continues IS NOT TRUE) OVER itinerary AS journey,
               row_number() OVER itinerary AS leg
        FROM legs WINDOW itinerary AS (PARTITION BY id_cliente ORDER BY departs, id_vuelo)
    )
    SELECT id_cliente, arg_min(id_vuelo, leg) AS first_flight, arg_min(origen, leg) AS origen,
           arg_max(destino, leg) AS destino, arg_min(departs, leg) AS departs_at,
           arg_max(arrives, leg) AS arrives_at, count(*) AS legs
    FROM numbered GROUP BY id_cliente, journey
"""

AIRPORT_REACH = f"""
    WITH RECURSIVE routes AS (
        SELECT DISTINCT origen, destino FROM vuelos WHERE {IS_VALID_ROUTE}
    ), paths(airport, goal, legs) USING KEY (airport, goal) AS (
        SELECT DISTINCT a, a, 0 FROM (SELECT unnest([origen, destino]) AS a FROM routes)
        UNION ALL
        SELECT DISTINCT p.airport, destino, p.legs + 1
        FROM paths p JOIN routes ON origen = p.goal
        ANTI JOIN recurring.paths known ON known.airport = p.airport AND known.goal = destino
    )
    SELECT airport, count(*) - 1 AS reachable, count(*) FILTER (legs = 1) AS nonstop,
           max(legs) AS max_legs, sum(legs)::BIGINT AS total_legs
    FROM paths GROUP BY airport
"""

ROUTE_NETWORK_COMPONENTS = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT date_trunc('month', fecha_salida)::DATE AS flight_month,
               unnest([origen, destino]) AS a, unnest([destino, origen]) AS b
        FROM vuelos WHERE {IS_VALID_ROUTE} AND fecha_salida IS NOT NULL
    ), labels(flight_month, airport, component) USING KEY (flight_month, airport) AS (
        SELECT DISTINCT flight_month, a, a FROM links
        UNION ALL
        SELECT l.flight_month, b, min(l.component)
        FROM labels l
        JOIN links ON links.flight_month = l.flight_month AND a = l.airport
        JOIN recurring.labels held ON held.flight_month = l.flight_month AND held.airport = b
        WHERE l.component < held.component GROUP BY l.flight_month, b
    )
    SELECT *, count(*) OVER (PARTITION BY flight_month, component) AS component_size FROM labels
"""

EARLIEST_ARRIVALS = f"""
    WITH RECURSIVE timed AS {TIMED_FLIGHTS}, hub AS (
        SELECT origen FROM timed GROUP BY origen ORDER BY count(*) DESC, origen LIMIT 1
    ), best(airport, arrives_at) USING KEY (airport) AS (
        SELECT destino, min(arrives) FROM timed JOIN hub USING (origen)
        WHERE departs >= TIMESTAMP '2025-01-01' GROUP BY destino
        UNION ALL
        SELECT destino, min(arrives)
        FROM best b
        JOIN timed ON origen = b.airport AND departs >= b.arrives_at + INTERVAL 45 MINUTE
        ANTI JOIN recurring.best held ON held.airport = destino AND held.arrives_at <= arrives
        GROUP BY destino
    )
    SELECT airport, (FROM hub) AS start_airport, arrives_at FROM best WHERE airport <> (FROM hub)
"""

JOURNEY_DEMAND = f"""
    SELECT origen, destino, count(*) AS journeys, count(*) FILTER (legs > 1) AS connecting,
           avg(minutes) FILTER (legs = 1) AS direct_minutes,
           avg(minutes) FILTER (legs > 1) AS connecting_minutes
    FROM (SELECT *, epoch(arrives_at - departs_at) / 60 AS minutes FROM ({CUSTOMER_JOURNEYS}))
    WHERE origen <> destino GROUP BY origen, destino
"""
