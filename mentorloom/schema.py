"""Declared schemas and integrity rules of the platform tables.

Every table is read with an explicit ``StructType``; the rule tables below
(required columns, length limits, unique keys, foreign keys) drive the
integrity audit, the clean snapshot and the validation of bulk changes.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "ts": TimestampNTZType(),
    "date": DateType(),
    "money": DecimalType(10, 2),
    "strings": ArrayType(StringType()),
}


def _struct(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "users": _struct(
        "id bigint, email string, password_hash string, first_name string, last_name string,"
        " role string, bio string, education string, experience string, phone string,"
        " location string, profile_image string, is_verified boolean, created_at ts, updated_at ts"
    ),
    "skillshowcase": _struct(
        "id bigint, user_id bigint, title string, description string, category string,"
        " skill_level string, portfolio_url string, file_path string, created_at ts"
    ),
    "skill_endorsements": _struct(
        "id bigint, skill_id bigint, endorser_id bigint, rating int, comment string, created_at ts"
    ),
    "courses": _struct(
        "id bigint, title string, description string, instructor_id bigint, category string,"
        " difficulty_level string, duration_hours int, price money, is_active boolean, created_at ts"
    ),
    "enrollments": _struct(
        "id bigint, user_id bigint, course_id bigint, progress_percentage int, completed boolean,"
        " enrolled_at ts, completed_at ts"
    ),
    "opportunities": _struct(
        "id bigint, employer_id bigint, title string, description string, type string,"
        " location string, salary_min money, salary_max money, required_skills strings,"
        " experience_level string, is_remote boolean, is_active boolean,"
        " application_deadline date, created_at ts"
    ),
    "applications": _struct(
        "id bigint, opportunity_id bigint, applicant_id bigint, cover_letter string,"
        " resume_path string, status string, applied_at ts"
    ),
    "mentorships": _struct(
        "id bigint, mentor_id bigint, mentee_id bigint, status string, focus_area string,"
        " started_at ts, ended_at ts, created_at ts"
    ),
    "messages": _struct(
        "id bigint, sender_id bigint, recipient_id bigint, subject string, message string,"
        " is_read boolean, created_at ts"
    ),
    "notifications": _struct(
        "id bigint, user_id bigint, title string, message string, type string,"
        " is_read boolean, created_at ts"
    ),
    "change_requests": _struct(
        "seq bigint, actor_id bigint, ts ts, kind string, user_id bigint, skill_id bigint,"
        " course_id bigint, opportunity_id bigint, application_id bigint, mentorship_id bigint,"
        " mentor_id bigint, recipient_id bigint, other_user_id bigint, notification_id bigint,"
        " email string, password_hash string, first_name string, last_name string, role string,"
        " bio string, education string, experience string, phone string, location string,"
        " path string, is_verified boolean, title string, description string, category string,"
        " skill_level string, difficulty_level string, portfolio_url string, file_path string,"
        " action string, reason string, rating int, comment string, duration_hours int,"
        " price money, progress_percentage int, type string, salary_min money, salary_max money,"
        " required_skills strings, experience_level string, is_remote boolean, is_active boolean,"
        " application_deadline date, cover_letter string, resume_path string, status string,"
        " focus_area string, subject string, message string"
    ),
    "uploads": _struct(
        "id bigint, user_id bigint, purpose string, name string, mime string, size bigint,"
        " uploaded_at ts"
    ),
}

# The ten tables of the platform store; the request log and the upload
# manifest are inputs, not store tables.
PLATFORM_TABLES = (
    "users",
    "skillshowcase",
    "skill_endorsements",
    "courses",
    "enrollments",
    "opportunities",
    "applications",
    "mentorships",
    "messages",
    "notifications",
)

RAW_TABLES = PLATFORM_TABLES + ("change_requests", "uploads")

# Key that identifies a delivered row: copies of one row share it.
ROW_KEY = {name: "id" for name in RAW_TABLES}
ROW_KEY["change_requests"] = "seq"

# NOT NULL columns declared by the store, besides the primary key.
REQUIRED: dict[str, tuple[str, ...]] = {
    "users": ("email", "password_hash", "first_name", "last_name", "role"),
    "skillshowcase": ("title", "category"),
    "courses": ("title", "category"),
    "opportunities": ("title", "description", "type"),
    "messages": ("message",),
    "notifications": ("title", "message", "type"),
}

# Declared character limits of bounded string columns.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "users": {
        "email": 255,
        "password_hash": 255,
        "first_name": 255,
        "last_name": 255,
        "role": 50,
        "phone": 20,
        "location": 255,
        "profile_image": 255,
    },
    "skillshowcase": {
        "title": 255,
        "category": 255,
        "skill_level": 50,
        "portfolio_url": 500,
        "file_path": 500,
    },
    "courses": {"title": 255, "category": 255, "difficulty_level": 50},
    "opportunities": {"title": 255, "type": 50, "location": 255, "experience_level": 50},
    "applications": {"resume_path": 500, "status": 50},
    "mentorships": {"status": 50, "focus_area": 255},
    "messages": {"subject": 255},
    "notifications": {"title": 255, "type": 50},
}

# Unique keys besides the primary key. A NULL in any column never collides.
UNIQUE: dict[str, tuple[str, ...]] = {
    "users": ("email",),
    "skill_endorsements": ("skill_id", "endorser_id"),
    "enrollments": ("user_id", "course_id"),
    "applications": ("opportunity_id", "applicant_id"),
    "mentorships": ("mentor_id", "mentee_id"),
}

# Foreign keys: (table, column, parent table, cascades on delete).
FOREIGN_KEYS: tuple[tuple[str, str, str, bool], ...] = (
    ("skillshowcase", "user_id", "users", True),
    ("skill_endorsements", "skill_id", "skillshowcase", True),
    ("skill_endorsements", "endorser_id", "users", True),
    ("courses", "instructor_id", "users", False),
    ("enrollments", "user_id", "users", True),
    ("enrollments", "course_id", "courses", True),
    ("opportunities", "employer_id", "users", False),
    ("applications", "opportunity_id", "opportunities", True),
    ("applications", "applicant_id", "users", True),
    ("mentorships", "mentor_id", "users", False),
    ("mentorships", "mentee_id", "users", False),
    ("messages", "sender_id", "users", False),
    ("messages", "recipient_id", "users", False),
    ("notifications", "user_id", "users", True),
)

# The rating check of skill_endorsements.
RATING_RANGE = (1, 5)

# Column order of each table, for writing results back in table shape.
COLUMNS: dict[str, list[str]] = {name: s.fieldNames() for name, s in SCHEMAS.items()}
