"""A one-request-at-a-time replay of the request log, for checking the bulk change operators.

It keeps the tables as Python dicts and applies the requests of one kind in
seq order, exactly as the platform would serve them one by one. The Spark
operators must agree with it request for request.
"""

import os

import pyarrow.parquet as pq

from mentorloom.schema import COLUMNS

#: Type and title of the notice that each kind of request emits.
NOTICES = {
    "set_verification": ("verification", "Verification Update"),
    "moderate_skill": ("moderation", "Content Moderated"),
    "update_progress": ("completion", "Course Completed!"),
    "update_application_status": ("application", "Application Update"),
    "update_mentorship_status": ("mentorship", "Mentorship Update"),
    "send_message": ("message", "New Message"),
}


def load(base, name, key="id"):
    rows = pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()
    out = {}
    for r in rows:
        out.setdefault(r[key], r)
    return out


def filled(v):
    return v is not None and v != "" and not (isinstance(v, int) and not isinstance(v, bool)
                                              and v == 0)


def longer(v, n):
    return v is not None and len(v) > n


class World:
    def __init__(self, base, log_base=None):
        self.users = load(base, "users")
        self.skills = load(base, "skillshowcase")
        self.ends = load(base, "skill_endorsements")
        self.courses = load(base, "courses")
        self.enr = load(base, "enrollments")
        self.opps = load(base, "opportunities")
        self.apps = load(base, "applications")
        self.links = load(base, "mentorships")
        self.msgs = load(base, "messages")
        self.notes = load(base, "notifications")
        self.log = sorted(load(log_base or base, "change_requests", "seq").values(), key=lambda r: r["seq"])

        self.base = {"users": _base(self.users), "skills": _base(self.skills),
                     "ends": _base(self.ends), "courses": _base(self.courses),
                     "enr": _base(self.enr), "opps": _base(self.opps), "apps": _base(self.apps),
                     "links": _base(self.links), "msgs": _base(self.msgs), "notes": _base(self.notes)}

    def tables(self):
        return {"users": self.users, "skillshowcase": self.skills, "skill_endorsements": self.ends,
                "courses": self.courses, "enrollments": self.enr, "opportunities": self.opps,
                "applications": self.apps, "mentorships": self.links, "messages": self.msgs,
                "notifications": self.notes}

    def drop_skill(self, sid):
        del self.skills[sid]
        for k in [k for k, e in self.ends.items() if e["skill_id"] == sid]:
            del self.ends[k]

    def role(self, a):
        u = self.users.get(a)
        return u["role"] if u else None

    def requests(self, kind):
        return [r for r in self.log if r["kind"] == kind]


def run(world, kind):
    """Apply every request of ``kind``; return ({seq: (outcome, reason)}, notices by seq)."""
    out, notes = {}, {}
    for r in world.requests(kind):
        step(world, r, out, notes)
    return out, notes


def run_all(world):
    """Apply the whole log in seq order; notices to present users also become notifications."""
    out, notes = {}, {}
    for r in world.log:
        step(world, r, out, notes)
        if r["seq"] in notes:
            store_notice(world, r, *notes[r["seq"]])
    return out, notes


def store_notice(world, r, user, message):
    if user is None or user in world.users:
        row = note_row(r, r["kind"], user, message, world.base["notes"])
        world.notes[row["id"]] = row


def _base(table):
    return max(table) if table else 0


def insert(table, base, r, name, **values):
    """A new row: columns of the table that the request has too, and ``values``."""
    table[base + r["seq"]] = {c: r.get(c) for c in COLUMNS[name]} | values | {"id": base + r["seq"]}


def put(table, key, r, *columns, **values):
    """Set columns of a stored row, if there is one, from the request and ``values``."""
    if key in table:
        table[key].update({c: r[c] for c in columns} | values)


def note_row(r, seq_kind, user, message, base):
    """The notification that a notice becomes."""
    type_, title = NOTICES[seq_kind]
    return {"id": base + r["seq"], "user_id": user, "title": title, "message": message, "type": type_,
            "is_read": False, "created_at": r["ts"]}


def step(w, r, out, notes):
    kind = r["kind"]

    def rej(r, why):
        out[r["seq"]] = ("rejected", why)

    def ok(r):
        out[r["seq"]] = ("applied", None)

    if True:
        a, role = r["actor_id"], w.role(r["actor_id"])
        admin = role == "admin"
        if kind == "register_user":
            if not all(filled(r[c]) for c in ("email", "password_hash", "first_name", "last_name")):
                rej(r, "missing_field")
            elif any(longer(r[c], 255) for c in ("email", "first_name", "last_name")) or \
                    longer(r["role"], 50):
                rej(r, "too_long")
            elif any(u["email"] == r["email"] for u in w.users.values()):
                rej(r, "duplicate")
            else:
                ok(r)
                insert(w.users, w.base["users"], r, "users", role="student" if r["role"] is None else r["role"],
                       is_verified=False, created_at=r["ts"], updated_at=r["ts"],
                       bio=None, education=None, experience=None, phone=None, location=None)
        elif kind == "update_profile":
            if r["user_id"] is None:
                rej(r, "missing_field")
            elif not (a == r["user_id"] or admin):
                rej(r, "forbidden")
            elif longer(r["phone"], 20) or longer(r["location"], 255):
                rej(r, "too_long")
            else:
                ok(r)
                put(w.users, r["user_id"], r, "bio", "education", "experience", "phone", "location", updated_at=r["ts"])
        elif kind == "set_profile_image":
            if r["user_id"] is None:
                rej(r, "missing_field")
            elif a is None or a != r["user_id"]:
                rej(r, "forbidden")
            elif not filled(r["path"]):
                rej(r, "missing_field")
            elif longer(r["path"], 255):
                rej(r, "too_long")
            else:
                ok(r)
                put(w.users, r["user_id"], r, profile_image=r["path"])
        elif kind == "set_verification":
            if r["user_id"] is None:
                rej(r, "missing_field")
            elif not admin:
                rej(r, "forbidden")
            elif r["user_id"] not in w.users:
                rej(r, "foreign_key")
            else:
                ok(r)
                put(w.users, r["user_id"], r, "is_verified", updated_at=r["ts"])
                notes[r["seq"]] = (r["user_id"], "Your account has been verified!"
                                   if r["is_verified"] is True
                                   else "Your account verification has been revoked.")
        elif kind in ("add_skill", "update_skill"):
            sk = w.skills.get(r["skill_id"])
            if kind == "update_skill" and r["skill_id"] is None:
                rej(r, "missing_field")
                return
            if kind == "update_skill" and sk is None:
                rej(r, "not_found")
                return
            if kind == "update_skill" and not (a is not None and sk["user_id"] == a or admin):
                rej(r, "forbidden")
                return
            if not (filled(r["title"]) and filled(r["category"])):
                rej(r, "missing_field")
            elif any(longer(r[c], n) for c, n in (("title", 255), ("category", 255),
                                                 ("skill_level", 50), ("portfolio_url", 500),
                                                 ("file_path", 500))):
                rej(r, "too_long")
            elif kind == "add_skill" and a not in w.users:
                rej(r, "foreign_key")
            else:
                ok(r)
                if kind == "add_skill":
                    insert(w.skills, w.base["skills"], r, "skillshowcase", user_id=a, created_at=r["ts"])
                else:
                    put(w.skills, r["skill_id"], r, "title", "description", "category", "skill_level", "portfolio_url")
        elif kind == "delete_skill":
            sk = w.skills.get(r["skill_id"])
            if r["skill_id"] is None:
                rej(r, "missing_field")
            elif sk is None or a is None or sk["user_id"] != a:
                rej(r, "not_found")
            else:
                ok(r)
                w.drop_skill(r["skill_id"])
        elif kind == "moderate_skill":
            if r["skill_id"] is None:
                rej(r, "missing_field")
            elif not admin:
                rej(r, "forbidden")
            else:
                ok(r)
                sk = w.skills.get(r["skill_id"])
                if r["action"] == "reject" and sk is not None:
                    notes[r["seq"]] = (sk["user_id"], f'Your skill "{sk["title"]}" has been '
                                                      f'removed. Reason: {r["reason"]}'
                                       .replace('"None"', '"null"').replace(": None", ": null"))
                    w.drop_skill(r["skill_id"])
        elif kind == "add_endorsement":
            pair = (r["skill_id"], a)
            if r["skill_id"] is None or not filled(r["rating"]):
                rej(r, "missing_field")
            elif not 1 <= r["rating"] <= 5:
                rej(r, "out_of_range")
            elif any((e["skill_id"], e["endorser_id"]) == pair for e in w.ends.values()):
                rej(r, "duplicate")
            elif r["skill_id"] not in w.skills or a not in w.users:
                rej(r, "foreign_key")
            else:
                ok(r)
                insert(w.ends, w.base["ends"], r, "skill_endorsements", endorser_id=a, created_at=r["ts"])
        elif kind == "add_course":
            if role not in ("instructor", "admin"):
                rej(r, "forbidden")
            elif not all(filled(r[c]) for c in ("title", "description", "category")):
                rej(r, "missing_field")
            elif longer(r["title"], 255) or longer(r["category"], 255) or \
                    longer(r["difficulty_level"], 50):
                rej(r, "too_long")
            else:
                ok(r)
                insert(w.courses, w.base["courses"], r, "courses", instructor_id=a, is_active=True, created_at=r["ts"],
                       price=0 if r["price"] is None else r["price"])
        elif kind == "enroll":
            if r["course_id"] is None:
                rej(r, "missing_field")
            elif any(e["user_id"] == a and e["course_id"] == r["course_id"] and a is not None
                     for e in w.enr.values()):
                rej(r, "duplicate")
            elif r["course_id"] not in w.courses or a not in w.users:
                rej(r, "foreign_key")
            else:
                ok(r)
                insert(w.enr, w.base["enr"], r, "enrollments", user_id=a, progress_percentage=0, completed=False,
                       enrolled_at=r["ts"])
        elif kind == "update_progress":
            p = r["progress_percentage"]
            if r["course_id"] is None:
                rej(r, "missing_field")
            elif p is not None and not 0 <= p <= 100:
                rej(r, "out_of_range")
            elif not any(e["user_id"] == a and e["course_id"] == r["course_id"] and a is not None
                         for e in w.enr.values()):
                rej(r, "not_found")
            else:
                ok(r)
                for i, e in w.enr.items():
                    if e["user_id"] == a and e["course_id"] == r["course_id"]:
                        put(w.enr, i, r, "progress_percentage", completed=p == 100,
                            completed_at=r["ts"] if p == 100 else None)
                if p == 100:
                    c = w.courses.get(r["course_id"])
                    title = c["title"] if c and c["title"] is not None else "null"
                    notes[r["seq"]] = (a, f"Congratulations! You completed: {title}")
        elif kind in ("add_opportunity", "update_opportunity"):
            o = w.opps.get(r["opportunity_id"])
            if kind == "update_opportunity":
                if r["opportunity_id"] is None:
                    rej(r, "missing_field")
                    return
                if o is None:
                    rej(r, "not_found")
                    return
                if not (a is not None and o["employer_id"] == a or admin):
                    rej(r, "forbidden")
                    return
                need = ("title", "description")
            else:
                if role not in ("employer", "admin"):
                    rej(r, "forbidden")
                    return
                need = ("title", "description", "type")
            if not all(filled(r[c]) for c in need):
                rej(r, "missing_field")
            elif any(longer(r[c], n) for c, n in (("title", 255), ("location", 255),
                                                 ("type", 50), ("experience_level", 50))):
                rej(r, "too_long")
            else:
                ok(r)
                if kind == "add_opportunity":
                    insert(w.opps, w.base["opps"], r, "opportunities", employer_id=a, is_active=True, created_at=r["ts"])
                else:
                    put(w.opps, r["opportunity_id"], r, "title", "description", "location", "salary_min", "salary_max",
                        "required_skills", "experience_level", "is_remote", "application_deadline", "is_active")
        elif kind == "apply":
            if r["opportunity_id"] is None:
                rej(r, "missing_field")
            elif role != "student":
                rej(r, "forbidden")
            elif any(x["opportunity_id"] == r["opportunity_id"] and x["applicant_id"] == a
                     for x in w.apps.values()):
                rej(r, "duplicate")
            elif r["opportunity_id"] not in w.opps:
                rej(r, "foreign_key")
            else:
                ok(r)
                insert(w.apps, w.base["apps"], r, "applications", applicant_id=a, status="pending", applied_at=r["ts"])
        elif kind == "update_application_status":
            ap = w.apps.get(r["application_id"])
            o = w.opps.get(ap["opportunity_id"]) if ap else None
            if r["application_id"] is None:
                rej(r, "missing_field")
            elif ap is None or o is None:
                rej(r, "not_found")
            elif not (a is not None and o["employer_id"] == a or admin):
                rej(r, "forbidden")
            elif longer(r["status"], 50):
                rej(r, "too_long")
            else:
                ok(r)
                put(w.apps, r["application_id"], r, "status")
                t = o["title"] if o["title"] is not None else "null"
                s = r["status"] if r["status"] is not None else "null"
                notes[r["seq"]] = (ap["applicant_id"], f'Your application for "{t}" has been {s}')
        elif kind == "request_mentorship":
            m = r["mentor_id"]
            if role != "student":
                rej(r, "forbidden")
            elif m is not None and any(x["mentor_id"] == m and x["mentee_id"] == a
                                       for x in w.links.values()):
                rej(r, "duplicate")
            elif m is not None and m not in w.users:
                rej(r, "foreign_key")
            else:
                ok(r)
                insert(w.links, w.base["links"], r, "mentorships", mentee_id=a, status="pending", created_at=r["ts"])
        elif kind == "update_mentorship_status":
            ln = w.links.get(r["mentorship_id"])
            if r["mentorship_id"] is None:
                rej(r, "missing_field")
            elif ln is None:
                rej(r, "not_found")
            elif not (a is not None and ln["mentor_id"] == a or admin):
                rej(r, "forbidden")
            elif longer(r["status"], 50):
                rej(r, "too_long")
            else:
                ok(r)
                put(w.links, r["mentorship_id"], r, "status",
                    ended_at=r["ts"] if r["status"] in ("completed", "cancelled") else None,
                    **({"started_at": r["ts"]} if r["status"] == "active" else {}))
                s = r["status"] if r["status"] is not None else "null"
                notes[r["seq"]] = (ln["mentee_id"],
                                   f"Your mentorship status has been updated to: {s}")
        elif kind == "send_message":
            if not r["recipient_id"] or not filled(r["message"]):
                rej(r, "missing_field")
            elif longer(r["subject"], 255):
                rej(r, "too_long")
            elif r["recipient_id"] not in w.users or a not in w.users:
                rej(r, "foreign_key")
            else:
                ok(r)
                email = w.users[a]["email"]
                insert(w.msgs, w.base["msgs"], r, "messages", sender_id=a, is_read=False, created_at=r["ts"])
                notes[r["seq"]] = (r["recipient_id"],
                                   f"You have a new message from {email if email else 'null'}")
        elif kind == "mark_conversation_read":
            n = 0
            if r["other_user_id"] is not None and a is not None:
                for msg in w.msgs.values():
                    if msg["sender_id"] == r["other_user_id"] and msg["recipient_id"] == a \
                            and msg["is_read"] is not True:
                        msg["is_read"] = True
                        n += 1
            out[r["seq"]] = n
        elif kind in ("login", "view_mentorship"):
            ok(r)
        elif kind == "mark_notification_read":
            nt = w.notes.get(r["notification_id"])
            if nt is not None and a is not None and nt["user_id"] == a and nt["is_read"] is not True:
                nt["is_read"] = True
                out[r["seq"]] = True
            else:
                out[r["seq"]] = False
    return out, notes
