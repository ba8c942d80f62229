"""Small synthetic source tables with nulls, ties, hot keys, boundary values and malformed text."""

import random
from datetime import date

from tests.rows import booking, change, customer, delay, flight, lines, total

AIRPORTS = ["HUB"] * 8 + ["AAA", "BBB", "CCC"] * 3
AIRPORTS += ["hub", "HÚB", " HUB", "A-B", "A", "B-A", "", "TOO LONG", None]
DAYS = [date(2025, 9, 6), date(2025, 9, 7)] * 8 + [date(2026, 9, 5), date(2026, 9, 9)]
DAYS += [date(2024, 12, 31), date(2025, 1, 1), date(2026, 12, 31), date(2027, 1, 1)]
DAYS += [date(1969, 12, 31), None]
TIMES = [
    "00:00",
    "00:30",
    "01:45",
    "05:00",
    "07:00",
    "22:00",
    "22:05",
    "22:10",
    "22:15",
    "23:59",
]
TIMES += [*TIMES, "24:00", "7:00", "10:00\n", None]
STATUSES = ["Aterrizado"] * 4 + [
    "Cancelado",
    " cancelado ",
    "CANCELADO\t",
    "",
    "\u00a0",
    None,
]
CLASSES = ["Turista"] * 4 + [
    "turista\u3000",
    "Básica",
    "Ba\u0301sica",
    "BASICA",
    "😀",
    "～",
    None,
]
SEATS = [0, 1, 32, 100, 180, 180, 180, -1, 32767, 32768, -32769, 2**31 - 1, None]
MINUTES = [0, -5, 14, 15, 59, 60, 179, 180, 32768, 70000, 2**31 - 1, -(2**31), None]
NAMES = [
    "Zuria Peña",
    " zuria pena\t",
    'O\'Bel, "Zu"',
    "a\\",
    "NULL",
    "",
    " ",
    "名前 😀",
    None,
]
TIERS = ["Jade", "jade ", "Ónix", "Onix", None]
TEXTS = ["Uno, Dos", "a\nb", "a\r\nb", "\r", '"', '""', "\\", "#x", " x ", "", None]

DUMP = [
    "INSERT INTO Clientes VALUES ('P1', 'O''Bel, (a);', 'NULL', 30, 1, NULL);",
    "INSERT INTO Clientes VALUES ('P1', 'Again', '', -0, -128, 'x');",
    "INSERT INTO Clientes VALUES (  'P2'  ,'a\\',' b ',007,NULL,'');",
    "INSERT INTO Clientes VALUES ('P3', 'Big flag', 'x', 30, 128, 'x');",
    "INSERT INTO Clientes VALUES ('P3', 'line\nbreak', '''', 2147483647, 0, '''''');",
    "INSERT INTO Clientes VALUES ('', 'Empty key', 'x', 30, 0, 'x');",
    "INSERT INTO Clientes VALUES (NULL, 'No key', 'x', 30, 0, 'x');",
    "INSERT INTO Clientes VALUES ('P4', 'Quoted number', 'x', '30', 0, 'x');",
    "INSERT INTO Clientes VALUES ('P5', 5, 'x', 30, 0, 'x');",
    "INSERT INTO Clientes VALUES ('P6', 'x', 'x', 30, 0, 'x');\n",
    "INSERT INTO Clientes VALUES ('P7', 'x', 'x', 30, 0, 'x', 'x');",
    "INSERT INTO Clientes VALUES ('P8', 'Cut",
    "INSERT INTO Clientes VALUES ",
    "INSERT INTO Retrasos VALUES ('P1', 'V1', 'x', 5, '2024-02-29');",
    "INSERT INTO Retrasos VALUES ('M2', 'V1', 'x', 5, '2025-02-29');",
    "INSERT INTO Retrasos VALUES ('M3', 'V1', 'x', 5, '2025-2-1');",
    "INSERT INTO Retrasos VALUES ('M4', 'V1', 'x', 2147483648, NULL);",
    "INSERT INTO Tripulacion VALUES ('E1', 'x', null, 1, 1);",
    "INSERT INTO Reservas VALUES ('B1', NULL, NULL, NULL, NULL, NULL);",
    "INSERT INTO Vuelos VALUES ('V1', 'A', 'B', '2025-01-01', '1:00', 5, 'x', 9, 'y', 3);",
    "insert into Clientes VALUES ('P9', 'x', 'x', 30, 0, 'x');",
    "-- INSERT INTO Vuelos VALUES (later);",
    "",
    None,
]

SUMMARY_LINES = [
    "cliente_id,nombre,total_vuelos,destinos_frecuentes",
    '1,"Bel, ""Zu""",10,"Uno,\nDos"',
    '"2", x ,9.0,a\\',
    '3.0,"",,',
    "-4,NULL,-0,NULL",
    "5," + "ñ" * 100 + ",1,x",
    "6," + "ñ" * 101 + ",1,x",
    ",x,1,x",
    ",x,1.5,x",
    "7,x, 1,x",
    "8,x,2147483648,x",
    "9223372036854775808,x,1,x",
    '9,a"b,1,x',
    '10,"a"b,1,x',
    '11,x,1,"open',
    "12,x,1",
    "13,x,1,x,x",
    "14;x;1;x",
    '15,x,1,"' + 'long "" ' * 20000 + '"',
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Sample rows from the edge-case values. Only ids and change ordering are guaranteed valid."""
    choice = random.Random(seed).choice
    flight_ids = ["V000"] * 120 + [f"V{i:03}" for i in range(240)]
    customer_ids = ["P00"] * 25 + [f"P{i:02}" for i in range(50)]

    def generate_flight(flight_id, airports=AIRPORTS, classes=CLASSES):
        return flight(
            flight_id,
            choice(airports),
            choice(airports),
            fecha_salida=choice(DAYS),
            hora_salida=choice(TIMES),
            duracion_min=choice([5, 5, 5, 60, 60, 75, 2880, 2**31 - 1, 0, -5, None]),
            estado=choice(STATUSES),
            capacidad=choice(SEATS),
            clase=choice(classes),
            ocupacion=choice(SEATS),
        )

    def generate_flight_update(flight_id):
        return generate_flight(flight_id, [*AIRPORTS, "NEW"], [*CLASSES, "Acogedora"])

    def generate_customer(customer_id):
        return customer(
            customer_id,
            choice(NAMES),
            pais=choice(["Norlandia", "NORLÁNDIA ", "", None]),
            edad=choice([40, 40, 999, None]),
            cliente_frecuente=choice([0, 1, 2, -1, None]),
            nivel_frecuencia=choice(TIERS),
        )

    def generate_change_log(key_column, ids, row_factory):
        changes = []
        for i in range(150):
            is_deleted = choice([True, False, False, False])
            row = {key_column: choice(ids)} if is_deleted else row_factory(choice(ids))
            changes += [change(i, 12 * choice(range(30)), row, is_deleted)] * choice(
                [1, 1, 1, 2]
            )
        return changes

    booking_dates = [date(2025, 1, day) for day in range(1, 17)] + [
        date(2026, 3, 1),
        None,
    ]
    return {
        "vuelos": [generate_flight(f"V{i:03}") for i in range(220)],
        "clientes": [generate_customer(f"P{i:02}") for i in range(40)],
        "reservas": [
            booking(
                f"B{i}",
                choice([*customer_ids, None]),
                choice([*flight_ids, None]),
                fecha_reserva=choice(booking_dates),
                clase=choice(CLASSES),
                estado=choice(["Emitida", "emitida", " Anulada", "Cambiada", None]),
            )
            for i in range(900)
        ],
        "retrasos": [
            delay(
                f"M{i}",
                choice([*flight_ids, None]),
                choice(MINUTES),
                motivo=choice(
                    ["Niebla", " NIEBLA", "Avería", "Averia", "", None, f"Nota {i}"]
                ),
                fecha=choice(DAYS),
            )
            for i in range(200)
        ],
        "tripulacion": [
            {
                "id_tripulacion": f"E{i}",
                "rol": choice(["Piloto", "piloto ", "", None, f"Solo {i}"]),
                "vuelos_asignados": choice([0, 3, None]),
                "horas_trabajadas_mes": choice(MINUTES),
            }
            for i in range(80)
        ],
        "vuelos_cambios": generate_change_log(
            "id_vuelo", flight_ids, generate_flight_update
        ),
        "clientes_cambios": generate_change_log(
            "id_cliente", customer_ids, generate_customer
        ),
        "resumen_extracto": [
            total(
                position,
                choice([-3, 2, 5, 70000]),
                choice([0] * 8 + [*range(20), 2**40, None]),
                choice([9, 10, 10, None]),
                nombre=choice([*NAMES, "😀" * 100, "x" * 101]),
                destinos_frecuentes=choice(TEXTS),
            )
            for position in range(150)
        ],
        "resumen_csv": lines(*SUMMARY_LINES),
        "volcado_sql": lines(*DUMP),
    }
