"""Plain-Python models that handle requests one at a time.

They restate the request rules as a loop over requests in order, so the
set-based Spark jobs can be checked against them on small inputs.
"""

from __future__ import annotations

import unicodedata


def text_key(s):
    """Case- and accent-insensitive comparison key (spaces count)."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


def _dedup(requests, order=None):
    seen = {}
    for r in requests:
        seen.setdefault(r["request_id"], r)
    return sorted(seen.values(), key=order or (lambda r: r["request_id"]))


def next_id(*ids):
    """The id after the highest in any of the lists; new rows never reuse an id that others refer to."""
    return max((i for own in ids for i in own if i is not None), default=0) + 1


def register_one_by_one(accounts, events, tiers, purchases, lines, requests, order=None, other_users=(), other_orders=()):
    """Outcome rows (request_id, outcome, user_id, is_new_user, order_id, ticket_id,
    price_cents, payment_status), handling requests in request_id order (or ``order``)."""
    by_sid, emails = {}, set()
    for a in accounts:
        if a["student_id"] is not None:
            k = text_key(a["student_id"])
            by_sid[k] = min(by_sid.get(k, a["user_id"]), a["user_id"])
        if a["email"] is not None:
            emails.add(text_key(a["email"]))
    event_ids = {e["event_id"] for e in events if e["event_id"] is not None}
    first_tier = {}
    for t in tiers:
        if t["event_id"] is None:
            continue
        cur = first_tier.get(t["event_id"])
        if cur is None or t["ticket_id"] < cur[0]:
            first_tier[t["event_id"]] = (t["ticket_id"], t["price_cents"])
    tier_event = {t["ticket_id"]: t["event_id"] for t in tiers}
    buyer = {p["order_id"]: p["buyer_user_id"] for p in purchases}
    held = set()
    for ln in lines:
        b = buyer.get(ln["order_id"])
        if b is not None and ln["ticket_id"] in tier_event:
            held.add((b, tier_event[ln["ticket_id"]]))
    next_user = next_id([a["user_id"] for a in accounts], [p["buyer_user_id"] for p in purchases], other_users)
    next_order = next_id([p["order_id"] for p in purchases], [ln["order_id"] for ln in lines], other_orders)

    out = []
    for r in _dedup(requests, order):
        row = {"request_id": r["request_id"], "user_id": None, "is_new_user": False, "order_id": None,
               "ticket_id": None, "price_cents": None, "payment_status": None}

        def done(outcome, row=row):
            row["outcome"] = outcome
            out.append(row)

        if any(r[c] is None for c in ("event_id", "full_name", "email", "student_id")):
            done("INVALID_FIELD")
            continue
        if r["event_id"] not in event_ids:
            done("EVENT_NOT_FOUND")
            continue
        sk = text_key(r["student_id"])
        user = by_sid.get(sk)
        if user is None:
            if len(r["full_name"]) > 120 or len(r["email"]) > 160 or len(r["student_id"]) > 20:
                done("INVALID_FIELD")
                continue
            if text_key(r["email"]) in emails:
                done("EMAIL_TAKEN")
                continue
        if user is not None and (user, r["event_id"]) in held:
            done("ALREADY_REGISTERED")
            continue
        if r["event_id"] not in first_tier:
            done("NO_TICKET")
            continue
        if len(r["email"]) > 254:
            done("INVALID_FIELD")
            continue
        if user is None:
            user = next_user
            next_user += 1
            by_sid[sk] = user
            emails.add(text_key(r["email"]))
            row["is_new_user"] = True
        held.add((user, r["event_id"]))
        ticket, price = first_tier[r["event_id"]]
        row.update(user_id=user, order_id=next_order, ticket_id=ticket, price_cents=price,
                   payment_status="PENDING" if r["payment_method"] == "cash" else "SUCCEEDED")
        next_order += 1
        done("ACCEPTED")
    return out


def resolve_one_by_one(accounts, requests, other_users=()):
    """(request_id, outcome, user_id) of get-or-create by student id, in request_id order."""
    by_sid, emails = {}, set()
    for a in accounts:
        if a["student_id"] is not None:
            k = text_key(a["student_id"])
            by_sid[k] = min(by_sid.get(k, a["user_id"]), a["user_id"])
        if a["email"] is not None:
            emails.add(text_key(a["email"]))
    next_user = next_id([a["user_id"] for a in accounts], other_users)
    out = []
    for r in _dedup(requests):
        if any(r[c] is None for c in ("full_name", "email", "student_id")):
            out.append((r["request_id"], "INVALID_FIELD", None))
            continue
        sk = text_key(r["student_id"])
        if sk in by_sid:
            out.append((r["request_id"], "EXISTING", by_sid[sk]))
            continue
        if len(r["full_name"]) > 120 or len(r["email"]) > 160 or len(r["student_id"]) > 20:
            out.append((r["request_id"], "INVALID_FIELD", None))
            continue
        if text_key(r["email"]) in emails:
            out.append((r["request_id"], "EMAIL_TAKEN", None))
            continue
        by_sid[sk] = next_user
        emails.add(text_key(r["email"]))
        out.append((r["request_id"], "CREATED", next_user))
        next_user += 1
    return out


def other_references(t):
    """User and order ids that the tables not given to the models refer to."""
    users = [r.user_id for r in t.org_members.select("user_id").collect()]
    orders = [r.order_id for r in t.payments.select("order_id").union(t.fee_ledger.select("order_id")).collect()]
    return {"other_users": users, "other_orders": orders}
