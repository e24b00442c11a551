"""Small source tables consisting mostly of edge cases. All values are synthetic."""

import math
import random
from datetime import date

from tests.support import month

NAN, INF = math.nan, math.inf

PORTS = [
    ("AAA", "ALTON", "NY"),
    ("AAB", "Alton", "ny"),
    ("AAC", "ALTON", "TX"),
    ("AAD", " alton ", " NY"),
    ("042", 'BÉLA, "OLD" PIER', " WA"),
    ("42", "CORBY", "07"),
    ("7E2", "DUNE", "A/B=%"),
    ("EMP", "", ""),
    ("", "ELY", "TX"),
    ("NOC", None, "TX"),
    ("NOS", "CORBY", None),
    ("XXX", "No PORT Code (XXX)", "No PORT Code (XXX)"),
    ("C1", "Collapsed (AAA) 03/14 (x)", "NY"),
    ("C2", "Collapsed into C1", "NY"),
    ("C3", "Collapsed (C2)", "NY"),
    ("C4", "Collapsed into C5", "NY"),
    ("C5", "Collapsed (C4) 01/14", "NY"),
    ("C6", "Collapsed into C4", "NY"),
    ("C7", "Collapsed into C7", "NY"),
    ("C8", "Collapsed into AAA ", "NY"),
    ("C9", "Collapsed (C8)", "NY"),
    ("CA", "Collapsed (AAA", "NY"),
    ("CB", "collapsed into AAA", "NY"),
    ("CC", "Collapsed ()", "NY"),
]

COUNTRIES = [
    (101, "NORLAND"),
    (102, "NORLAND"),
    (103, "Côte Verte"),
    (104, "SUDIA, REPUBLIC OF"),
    (105, "INVALID: STATELESS"),
    (106, "No Country Code (106)"),
    (107, "ESTAVIA"),
    (108, "COTE VERTÉ"),
    (109, "OZ"),
    (110, ""),
    (111, "ABC"),
    (5_000_000_000, "Collapsed Norland"),
]

_DAY_NUMBERS = [20453, 20454.9, 20456, 20545.9, 20546, 20574, 20575, 20820, -0.5, -1.5]
_BAD_DAY_NUMBERS = [
    None,
    NAN,
    INF,
    -INF,
    3e6,
    2e10,
    -715510,
    -715509.5,
    2936549.5,
    2936550,
]
_TEMPERATURES = [None, -3.5, 0.0, 7.25, 7.25, 21.0, 30.5]
_READING_DATES = [
    None,
    date(1743, 11, 1),
    date(1999, 12, 31),
    date(2000, 1, 1),
    date(2013, 4, 1),
]
_COORDINATES = [
    *(
        None,
        "",
        "12.5",
        "east, north",
        "NaN, Infinity",
        "1d, 0x1p3",
        "181, 0",
        "0, -90.5",
    ),
    *(
        "-73.5, 40.25",
        "-73.5,40.25",
        " -73.6 , 40.3 , 0",
        "-73.9, 40.0",
        "-7.35e1, +40.5",
    ),
    *(
        "179.9, 10",
        "-179.9, 10.1",
        "0, 89.9",
        "170, 89.85",
        "-0.0, 0",
        "0.0, 0.0",
        "-.25, 0.",
    ),
]


def make_edge_case_tables() -> dict[str, list]:
    """Generate rows for every source, sampling small pools of edge cases to force collisions."""
    rng = random.Random(7)
    tables = {
        "raw_arrivals": _make_arrivals(rng),
        "airport_codes": _make_airports(rng),
        "city_demographics": _make_census(rng),
        "country_readings": _make_country_readings(rng),
        "city_readings": _make_city_readings(rng),
    }
    with_duplicates = {
        name: rows + rng.choices(rows, k=20) for name, rows in tables.items()
    }
    static_tables = {
        "port_codes": PORTS,
        "country_codes": COUNTRIES,
        "download_lines": _make_download_lines(),
    }
    return with_duplicates | static_tables


def _make_arrivals(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    ids = [None, -5, 0, 5748881, 2**40, *range(1, 250)]
    ports = [
        None,
        "aaa",
        "AAA ",
        "ZZZ",
        *["AAA"] * 12,
        *(code for code, _, _ in PORTS[:-2]),
    ]
    periods = [(2016, 4)] * 6 + [
        (2016.9, 4.5),
        (2016, 1),
        (2015, 12),
        (2016, 13),
        (2016, None),
    ]
    return [
        (
            pick(ids),
            *pick([*periods, (NAN, 4), (3e9, 4), (None, None)]),
            pick([None, 999, 101, 101, 101, 102, 103, 104, 105, 106, 5_000_000_000]),
            pick(ports),
            pick(_DAY_NUMBERS * 3 + [20574] * 25 + _BAD_DAY_NUMBERS),
            pick([1, 1, 1, 1, 1, 2, 3, 0, 1.5, NAN, None]),
            pick(_DAY_NUMBERS * 2 + [None] * 15 + _BAD_DAY_NUMBERS),
            pick([1, 2, 2, 3, 2.5, 9, NAN, None]),
            pick([None] * 8 + ["", "x" * 3000]),
            pick([None] * 8 + ["U"]),
            pick([1980, 1980.7, 2016, 2017, 1897, 1896, -2147483648, NAN, INF, None]),
            pick(["XY", "XY", "xy ", "éa", "\U0001f600", "￮", "", " ", None]),
            pick(["00042", "42", " 042", "000", "0", "0a", "", None]),
            pick([date(2015, 12, 1), month(1), month(4), month(4), month(5), month(9)]),
        )
        for _ in range(900)
    ]


def _make_airports(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    rows = []
    for i in range(160):
        code, _, state = pick(PORTS[:9] + PORTS[10:11])
        region = pick([f"US-{(state or '').strip()}"] * 5 + ["US-ZZ", None])
        rows.append(
            (
                f"{pick('ZzÄ')}{i}",
                pick(
                    ["small_airport", "heliport", "heliport", "Closed", "closed", None]
                ),
                pick(["Alpha", 'Beta, "B"', "Échelle", "", None]),
                pick([None, 0, 11, -5, 1250, 2147483647]),
                "NA",
                pick(["US"] * 6 + ["us", None]),
                region,
                None,
                pick([None, ""]),
                pick([code] * 5 + [None]),
                None,
                pick(_COORDINATES),
            )
        )
    unmatched = [("NOC", "closed", "US", "US-TX"), ("C1", "heliport", None, "US-NY")]
    for code, kind, country, region in unmatched:
        rows.append(
            (
                code,
                kind,
                "Stub",
                1,
                "NA",
                country,
                region,
                None,
                None,
                code,
                None,
                "1, 2",
            )
        )
    return rows


def _make_census(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    cities = [
        ("Alton", "NY"),
        ("ALTON", "ny"),
        ("Alton ", "NY"),
        ("Alton", "TX"),
        ("Ely", "TX"),
    ]
    cities += [
        ("Corby", "07"),
        ("Corby", None),
        (None, "TX"),
        ("Dune", "a/b=%"),
        ("Far", "NY"),
    ]
    rows = [("", None, None, None, None, 0, None, 5, None, "", None, 3)]
    for city, state_code in cities * 4:
        counts = (
            pick([None, rng.randrange(1000, 90000)]),
            7,
            pick([None, rng.randrange(900)]),
        )
        race_fields = pick(["Hill", "Vale", "vale", None]), pick(
            [None, 10, 10, -2147483648]
        )
        rows.append(
            (
                city,
                "State",
                pick([31.5, NAN]),
                1,
                2,
                *counts,
                2.5,
                state_code,
                *race_fields,
            )
        )
    return rows


def _make_country_readings(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    countries = [
        None,
        "Norland",
        "norland",
        "CÔTE VERTE",
        "Estovia",
        "Estavie",
        "Ozz",
        "Abcd",
    ]
    return [
        (
            pick(_READING_DATES),
            pick([*_TEMPERATURES, NAN]),
            pick([None, 0.5]),
            pick(countries),
        )
        for _ in range(70)
    ]


def _make_city_readings(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    cities = [None, "", "Alton", "alton", 'Béla, "Old" Pier', "Corby", "Far"]
    countries = [None, "United States", "United States", "united states", "Norland"]
    temperatures = [*_TEMPERATURES, NAN, INF]
    random_rows = [
        (
            pick(_READING_DATES),
            pick(temperatures),
            pick([None, 0.5]),
            pick(cities),
            pick(countries),
        )
        for _ in range(200)
    ]
    time_series_rows = [
        (
            date(year, month_number, day),
            pick(temperatures),
            pick([0.1, 0.2]),
            city,
            "United States",
        )
        for city in ("Ely", "Dune")
        for year in range(1997, 2003)
        for month_number in range(1, 13)
        for day in rng.choices([1, 15], k=rng.randrange(3))
    ]
    return random_rows + time_series_rows


def _make_download_lines() -> list[tuple]:
    # Most of these lines are deliberately corrupted.
    stub = 'heliport,Stub,1,NA,,US-NY,,,C1,,"1, 2"'
    airport_header = (
        "ident,type,name,ft,continent,country,region,town,gps,iata,local,coordinates"
    )
    format_census_line = "Alton;State;{};1;2;{};4;5;2.5;NY;{};{}".format
    downloads = {
        ("a1.csv", "airports", month(2)): [
            airport_header,
            f"C1,{stub}".replace("Stub", "Renamed"),
            'NOC,closed,"Say ""hi"", \\ there",+7,NA,US,US-TX, padded ,"",007,,"1, 2"',
            *(
                f"N{ft},a,b,{ft},,,,,,,,"
                for ft in ("", "1.0", " 1", "2147483648", "-0", "high")
            ),
            f",{stub}",
            f"#N,{stub}",
            f"L,{stub},extra",
            'Q,a,"' + 'long ""text"", ' * 3000 + '",1,,,,,,,,""""',
            ",,,,,,,,,,,",
            "",
            "short,line",
            airport_header,
        ],
        ("a0.csv", "airports", month(6)): [
            airport_header,
            f"C1,{stub}",
            "N,later,,,,,,,,,,",
        ],
        ("d.csv", "demographics", month(2)): [
            'City;"State; name";Age;M;F;Total;Vets;;Size;Code;Race;Count',
            format_census_line("31.5", "3", '"Hill; Vale"', "9"),
            format_census_line("", "", "Hill, Vale", '"9"'),
            format_census_line("1e1", "3000000000", "Hill", "9"),
            format_census_line("31,5", "3", "Hill", "9"),
            format_census_line("NaN", "3", "Hill", ""),
            "Alton,State,1,1,1,1,1,1,1,NY,Hill,1",
        ],
        ("t1.csv", "city_temperatures", month(2)): [
            "dt,Temperature,Uncertainty,City,Country",
            "2013-04-01,1.5,0.5,Alton,United States",
            "2013-04-01,1.50,.5,Alton,United States",
            "2013-04-01,,,Alton,United States",
            '2000-01-01,-2,1E-1,"Béla, ""Old"" Pier",United States',
            "0001-01-01,1,1,Far,Norland",
            "2031-01-01,1,1, ,Norland",
            "2014-01-01,1,1,,Norland",
            "2014-01-01,Infinity,1,Far,Norland",
            ",1,1,Far,Norland",
        ],
        ("t2.csv", "city_temperatures", month(2)): [
            None,
            "2031-01-01,9,9, ,Norland",
            *(
                f"{day},1,1,Far,Norland"
                for day in ("2014-02-30", "2014-2-3", "0000-01-01", "2014")
            ),
            "",
        ],
        ("blank.csv", "other", month(2)): ["", "", "x"],
        ("bare.csv", "other", month(2)): ["only,header"],
    }
    return [
        (file_name, line_number, feed, fetched_on, line)
        for (file_name, feed, fetched_on), lines in downloads.items()
        for line_number, line in enumerate(lines, start=1)
        if line is not None
    ]
