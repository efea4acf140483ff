"""Synthetic sources with far more ties, nulls, zeros, duplicates and malformed text than real data.

Values are sampled from very short lists, so every tie-breaker and boundary is exercised many times.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import tables as t

PRODUCTS = [
    "2880",
    "2881",
    "10",
    "010",
    "11",
    "12",
    "13",
    "14",
    "15",
    "16",
    "Z",
    "ñ",
    " 2880",
]
PACKS = ["K1", "K2", "K3", "K4", "K5", "K6", "K7"]
NAMES = [
    "LECHE ENTERA 1L",
    " Léche light",
    "PAN LECHE",
    "Piña 1.5l!",
    "PIÑA",
    "PAN PACK X2",
]
NAMES += [
    "SALSA DOYPACK",
    "YAPA PAN",
    "PAN + LECHE",
    'Tv 8"',
    "leche entera 1l caja",
    "",
    None,
]
TERMS = ["l", "le", "LECHE", "leche e", "pan", " Pán ", "piña", "a", "zz"]
TERMS += ["! ", "🍌", "", None, "! !"]
COUPONS = [None, None, "", "MAY-1", "POC-FAV-2", "POC-MAY-", "FAV-", "may-1", "XMAY-"]
EVENTS = [
    "search",
    "search",
    "search",
    "add_to_cart",
    "add_to_cart",
    "begin_checkout",
    "x",
]
PAGES = [
    f"https://{host}.example/{n}" for host in ("rival-a", "rival-b") for n in range(5)
]
PRICES = [
    None,
    0,
    -1,
    "2.50",
    "4.99",
    5,
    5,
    "5.25",
    8,
    10,
    10,
    "10.01",
    "12.50",
    20,
    500,
]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, preserving the unique keys of the real sources."""
    rng = random.Random(seed)
    choice = rng.choice
    skus = PRODUCTS + PACKS
    days = [date(2022, 2, 20) + timedelta(n) for n in range(14)]
    days += [date(2021, 10, 28) + timedelta(n) for n in range(0, 190, 7)]
    days += [date(2022, 3, 29) + timedelta(n) for n in range(4)] + [date(2022, 5, 1)]

    def biased_choice(common_value, *rare_values):
        return common_value if rng.random() < 0.85 else choice(rare_values)

    def random_timestamp() -> str:
        return f"{choice(days)} {choice(['00:00:00', '12:00:00', '23:59:59.999999'])}"

    def random_link() -> str | None:
        url = choice(PAGES)
        return choice([url, url, url + "/", url + "/", f" {url}//", url + "x", None])

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    def random_attributes() -> dict:
        return {
            "category": choice(["Dairy", "Bakery", "", None]),
            "product_family": choice(["Milk", "Bread", None]),
            "brand": choice(["One", "Two", None]),
        }

    def random_order_line() -> dict:
        quantity = biased_choice(choice([1, 1, 2, 3]), 0, -1, 0.375, None)
        gross_value = biased_choice(
            round((quantity or 1) * choice([4.99, 5, 5.25, 10, 11.01]), 2), 0, -3, None
        )
        created_at = random_timestamp()
        return t.make_order_line(
            choice([*skus, "2880", "2880", "unknown"]),
            created_at,
            quantity,
            gross_value,
            net_value=biased_choice(gross_value, 0, 1.01, None),
            loaded_at=datetime.fromisoformat(created_at)
            + timedelta(biased_choice(0, 10, 80)),
            order_id=rng.randrange(250),
            leader_id=choice([1, 2, 3, 4, rng.randrange(5, 200), None]),
            country=biased_choice("PE", "PE", "BR", None),
            facility=biased_choice("LIMA", "Lima", None, None),
            order_status=biased_choice("DELIVERED", "CANCEL", "cancel", None),
            item_pack_sku=biased_choice(None, *PACKS, "K0"),
            category=choice(["Shop", None]),
            description=choice(["a", "B", None]),
            coupon=choice(COUPONS),
        )

    def random_app_event() -> dict:
        day = choice(
            [date(2022, 3, 30), date(2022, 4, 3), date(2022, 4, 3), date(2022, 4, 30)]
        )
        event_ts = datetime.fromisoformat(f"{day} 20:00") + timedelta(
            minutes=15 * rng.randrange(30), microseconds=biased_choice(0, 1)
        )
        candidate_ids = [rng.randrange(40), str(rng.randrange(40)), rng.randrange(300)]
        session_id = choice([0, "0", *candidate_ids, None])
        params = json.dumps({"session_id": session_id, "search_term": choice(TERMS)})
        quantities = [
            "1",
            "2",
            " 1",
            "1.0",
            "-1",
            "1,5",
            "",
            "0",
            "1\n",
            "1.2345",
            None,
        ]
        item_ids = [*PRODUCTS, "10 ", None]
        items = [
            biased_choice((choice(item_ids), choice(NAMES), choice(quantities)), None)
            for _ in range(choice([0, 1, 2, 4]))
        ]
        return t.make_event(
            choice(EVENTS),
            session_id,
            event_ts,
            items=items,
            event_params=biased_choice(params, params[:-1], None, "{}", "[]"),
            event_date=event_ts.date() + timedelta(biased_choice(0, 1)),
            platform=biased_choice(choice(["IOS", "ANDROID"]), "WEB", "KIOSK", None),
            geo_country=biased_choice("Peru", "Perú", None),
            geo_region=choice(["Lima", "Lima", "La Libertad", "", None]),
            **biased_choice({}, {"cart_items": None}),
        )

    # A pack contains products and earlier packs; the last two also contain each other (a cycle).
    pack_components = {
        (pack, sku)
        for index, pack in enumerate(PACKS)
        for sku in rng.sample(PRODUCTS[:5] + PACKS[:index], 3)
    }
    pack_components |= {("K6", "K7"), ("K7", "K6")}
    months = sorted({day.replace(day=1) for day in days})
    return {
        "order_lines": add_duplicates([random_order_line() for _ in range(3500)]),
        "app_events": add_duplicates([random_app_event() for _ in range(2000)]),
        "pack_components": [
            t.make_pack_component(
                pack,
                sku,
                choice([1, 1, 2, 3, "0.5", 0, None]),
                choice([1, 1, 1, 0, None]),
            )
            for pack, sku in sorted(pack_components)
        ],
        "product_master": [
            {
                "sku": sku,
                "description": choice(NAMES),
                "sku_status": biased_choice("ACTIVO", "PACK", "YAPA", None),
                **random_attributes(),
            }
            for sku in rng.sample(skus, len(skus) - 3)
        ],
        "logistics_skus": [
            t.make_article(
                choice([*PRODUCTS, None]),
                choice(NAMES),
                company_id=biased_choice("STOREPE", "STOREBR", None),
                sku_number=choice([2880, 2881, 10, 11, 12, 13, None]),
                **random_attributes(),
            )
            for _ in range(40)
        ],
        "leader_tiers": [
            {"leader_id": leader_id, "calendar_month": month, "tier": tier}
            for leader_id in range(1, 30)
            for month in rng.sample(months, len(months) - 2)
            for tier in [
                choice(
                    ["oro", "mayorista", "mayorista_1", "Mayorista", " mayorista", None]
                )
            ]
        ],
        "supply_stock": [
            {
                "sku": sku,
                "calendar_date": day,
                "facility": facility,
                "nbo": choice(["NBO", "", None]),
                "abc_class": choice(["A", "B", None]),
            }
            for sku in PRODUCTS[:-2]
            for facility in ("LIMA", "TRUJILLO")
            for day in rng.sample(sorted(set(days)), 30)
        ],
        "promo_calendar": add_duplicates(
            [
                t.make_promotion(
                    biased_choice(choice(skus), "NUEVO", "Por Crear", None),
                    None,
                    choice(PRICES),
                    effective_at=biased_choice(
                        random_timestamp(), "2022-04-03", "2022-04-04", None
                    ),
                    feed=biased_choice(choice(["tracking", "offers"]), "other"),
                    country=biased_choice("PE", "BR", None),
                    state_code=choice(
                        ["LIMA", "LIMA", "LIMA", "Lima", "TJL", "TRJ", None]
                    ),
                    campaign=choice(["Sale", "sale", "Ñ", "sin_promo", None]),
                )
                for _ in range(1500)
            ]
        ),
        "cost_changes": add_duplicates(
            [
                t.make_cost_change(
                    biased_choice(choice(PRODUCTS), "K2", "K6", None),
                    choice(days),
                    choice([None, 0, 3, 3, "3.3333", "4.5", 6, 60]),
                    registered_at=biased_choice(
                        random_timestamp(),
                        "2020-12-01",
                        "2020-12-20",
                        "2022-05-09",
                        None,
                    ),
                    facility=biased_choice("LIMA", "TRUJILLO", "Lima", None),
                    tax=choice([None, 0, "0.18"]),
                )
                for _ in range(220)
            ]
        ),
        "curated_links": add_duplicates(
            [
                t.make_curated_link(
                    choice([*PRODUCTS, None]),
                    random_link(),
                    biased_choice(choice("AB"), "a", "C", None),
                    description=choice(NAMES),
                )
                for _ in range(30)
            ]
        ),
        "name_matches": add_duplicates(
            [
                t.make_match(
                    choice([*skus, None]),
                    biased_choice(choice(PAGES), random_link()),
                    choice([None, 0.3, 0.5, 0.7, 0.7, 0.8, 1.0, 1.5]),
                    site=choice("AB"),
                    description=choice(NAMES),
                    competitor_sku=choice(["1", "2", None]),
                    competitor_description=choice(NAMES),
                )
                for _ in range(110)
            ]
        ),
        "competitor_scrapes": add_duplicates(
            [
                t.make_scrape(
                    choice(PAGES) + biased_choice("", "", "/"),
                    choice(days),
                    choice(PRICES),
                    choice(PRICES),
                    choice(PRICES),
                    site=biased_choice(choice("AB"), "A", "C"),
                    scraped_at=choice(
                        ["2022-01-31", "2022-02-01", "2022-04-01", "2022-04-28"]
                    ),
                )
                for _ in range(900)
            ]
        ),
    }
