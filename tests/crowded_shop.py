"""Generate a small random shop dataset with frequent key collisions and heavy skew.

Sessions, products, emails, tokens and timestamps are sampled from small pools, so business rules
interact far more often than in real logs, and some keys account for a third of the rows or more.
All names, addresses, hashes, tokens and malformed files are synthetic test data.
"""

import json
import random
from datetime import datetime
from decimal import Decimal

from tests.support import at

SESSION_IDS = [1] * 8 + [2] * 4 + [3, 4, 5, 10, 2**40]
PRODUCT_IDS = [1] * 5 + [2, 2, 3, 4, 5, 6, 7, 99]
NUMBER_FORMATS = ["{}"] * 8 + [
    "0{}",
    " {}",
    "{}.0",
    "{}.5",
    "{}0E-1",
    "+{}",
    "-{}",
    "{}x",
    "",
]
EMAILS = ["ann@x.test"] * 4 + [
    "ANN@x.test",
    "bo@x.test",
    "é@x.test",
    "É@x.test",
    " bo@x.test",
]
EMAILS += ["", None]
NEW_EMAILS = [f"new{n}@x.test" for n in range(12)] + [
    "NEW1@x.test",
    "a@b@x.test",
    "@x.test",
]
TOKENS = ["t1"] * 4 + ["t2", "t3", "T1", "x' OR 'x'='x", "", None]
NEW_TOKENS = ["n1", "n2", "n3", "n4"]
PASSWORD_HASHES = ["d1"] * 4 + ["d2"] * 3 + ["d3", "", None]


def generate_shop_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the shop tables as lists of rows, keyed by table name."""
    return _ShopDataGenerator(seed).tables()


class _ShopDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        return {
            "products": [self.product(id) for id in range(1, 12)],
            "users": [self.user(id) for id in self.sample(range(1, 40), 16)],
            "saved_carts": [
                {
                    "session_id": session,
                    "product_id": id,
                    "quantity": self.pick(1, 2, 11, 0, 2**33),
                }
                for session in range(1, 30)
                for id in set(self.choices(PRODUCT_IDS, k=self.randrange(9)))
            ],
            "shipping_choices": [
                {"session_id": session, "ship": self.pick(True, False, None)}
                for session in range(10, 40)
            ],
            "requests": self.log(500, self.request),
            "cart_events": self.log(500, self.cart_events),
            "account_events": self.log(500, self.account_event),
            "widget_adds": self.log(80, self.press),
            "catalog_feeds": [self.feed(id) for id in range(40)],
            "listing_pages": [self.page(id) for id in range(6)],
        }

    def pick(self, *options):
        return self.choice(options)

    def time(self) -> datetime:
        """Return a random timestamp, biased towards ties and window boundaries."""
        return at(
            days=self.pick(0, 0, 0, 0, 1, 2, 6, 7, 9, 15),
            minutes=self.pick(0, 0, 1, 1, 5, 10, 30, 60, 360),
            microseconds=self.pick(0, 0, 1, -1, self.randrange(10**7)),
        )

    def number(self, value: int) -> str | None:
        return (
            None if self.random() < 0.03 else self.choice(NUMBER_FORMATS).format(value)
        )

    def log(self, num_requests: int, generate_rows) -> list[dict]:
        """Generate shuffled log rows with some duplicates. All logs share the same seq range."""
        rows = []
        for seq in self.sample(range(-100, 700), num_requests):
            session = self.pick(
                *SESSION_IDS, self.randrange(20, 60), self.randrange(20, 60)
            )
            metadata = {"session_id": session, "seq": seq, "ts": self.time()}
            rows += [metadata | row for row in generate_rows()]
        rows += self.sample(rows, num_requests // 10)
        return self.sample(rows, len(rows))

    def product(self, product_id: int) -> dict:
        return {
            "id": product_id,
            "name": self.pick("Oat bar", " oat BAR ", "Jalapeño dip", "", None),
            "description": self.pick('<p>"Good"\nstuff</p>', "", None),
            "price": self.pick(
                None, Decimal(0), *map(Decimal, ("0.05", "12.5", "12.5", "999.99"))
            ),
            "rrp": self.pick(None, Decimal(0), Decimal(5), Decimal("20.01")),
            "quantity": self.pick(None, -2, 0, 3, 8, 500),
            "img": self.pick("a.png", "", None),
            "date_added": self.pick(
                None, datetime(2025, 3, 9, 2, 30), datetime(2024, 1, 1)
            ),
        }

    def user(self, user_id: int) -> dict:
        return {
            "id": user_id,
            "full_name": self.pick(f"User {user_id}", "<b>Bo</b>", "", None),
            "email": self.choice(EMAILS),
            "password": self.choice(PASSWORD_HASHES),
            "token": self.choice(TOKENS),
            "status": self.pick("1", "1", "1", "0", None),
            "photo": self.pick("me.png", None),
        }

    def request(self) -> list[dict]:
        page = self.pick(
            *["cart"] * 6, *["product"] * 4, "products", "placeorder", "Cart", None
        )
        query = {"page": page, "id": self.number(self.choice(PRODUCT_IDS))}
        query |= self.pick({}, {"p": self.number(self.randrange(5))})
        query |= self.pick({}, {}, {"remove": self.number(self.choice(PRODUCT_IDS))})
        query |= {"ref": "../notes"} if self.random() < 0.03 else {}
        add = {
            "product_id": self.number(self.choice(PRODUCT_IDS)),
            "quantity": self.number(self.randrange(4)),
        }
        fields = {
            self.pick(
                "quantity-{}", "quantity-{}", "{}quantity-", "quantity-0{}"
            ).format(id): value
            for id in self.choices(PRODUCT_IDS, k=3)
            for value in [self.number(self.randrange(4))]
        }
        buttons = self.pick(
            {"update": ""}, {"placeorder": ""}, {"update": None, "placeorder": "1"}
        )
        form = self.pick(
            None, add, add, fields | buttons, fields | buttons, add | buttons
        )
        return [{"query": None if self.random() < 0.02 else query, "form": form}]

    def cart_events(self) -> list[dict]:
        ops = (
            ["add"] * 6
            + ["set"] * 5
            + ["remove"] * 3
            + ["checkout"] * 6
            + ["clear", "ADD"]
        )
        return [
            {
                "sub_seq": sub_seq,
                "op": self.choice(ops),
                "product_id": self.pick(*PRODUCT_IDS, None),
                "quantity": self.pick(1, 1, 1, 2, 2, 0, -1, None),
            }
            for sub_seq in range(self.pick(1, 1, 1, 3))
        ]

    def account_event(self) -> list[dict]:
        ops = ["signin"] * 7 + ["signup", "verify", "reset", "profile"] * 2
        op = self.pick(*ops, "forgot", "logout", "LOGOUT")
        password = self.choice(PASSWORD_HASHES)
        event = {
            "op": op,
            "user_id": self.pick(self.randrange(40), self.randrange(40), None),
            "full_name": self.pick(*(f"Name {n}" for n in range(9)), "", None),
            "email": self.choice(self.pick(EMAILS, EMAILS, NEW_EMAILS)),
            "password": password,
            "cpassword": (
                password if self.random() < 0.9 else self.choice(PASSWORD_HASHES)
            ),
            "token": self.choice(TOKENS + NEW_TOKENS),
            "photo_name": self.pick("a.png", "b.png", "c.png", ""),
            "photo_type": self.pick(
                "image/png", "image/png", "IMAGE/GIF", "text/plain", None
            ),
            "photo_size": self.pick(1, 5_242_880, 5_242_881, None),
        }
        return [event]

    def press(self) -> list[dict]:
        return [
            {
                "page_id": self.pick(0, 0, 1, 2, 9, None),
                "product_id": self.choice(PRODUCT_IDS),
            }
        ]

    def feed(self, feed_id: int) -> dict:
        entries = [
            {
                "id": self.pick(*PRODUCT_IDS, "2", "sku-1", None),
                "title": self.pick("Oat bar", 'Dip "é"', "", None, 5),
                "image": self.pick("a.png", "https://x.test/a.png", "data:,", "", None),
                "price": self.pick(1, 1, 1.005, "2.5", 0, -1, "ask", None),
                "category": self.pick("Snacks", " snacks", "Dips", "All", "", None),
            }
            for _ in range(self.randrange(8))
        ]
        body = json.dumps({"products": entries}, indent=self.pick(None, 2))
        body = self.pick(*[body] * 10, body[:-3], "", None, '{"products": null}')
        return {"feed_id": feed_id, "received_at": self.time(), "body": body}

    def page(self, page_id: int) -> dict:
        buttons = [
            self.pick("{}", "{}", "{}", "<!-- {} -->").format(
                f'<button data-id="{self.number(self.choice(PRODUCT_IDS))}"'
                f" class='a {self.pick('my-cart-btn', 'my-cart-btn', 'my-cart-btn2')}'"
                ' data-name="Oat bar" data-summary="a &amp;lt; b > c"'
                f" data-price='{self.pick('12.50', '12.5', '0.05', '1.005')}'"
                f' data-quantity="{self.number(self.randrange(3))}">Buy</button>'
            )
            for _ in range(12)
        ]
        return {
            "page_id": page_id,
            "fetched_at": self.time(),
            "html": "\n".join(buttons),
        }
