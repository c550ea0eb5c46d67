"""Report settings and the default programme rows."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

DEFAULT_AS_OF = datetime(2024, 6, 3, 1, 30, 0)

# Words that mark a cohort as a test or internal product (matched ignoring case).
TEST_NAME_WORDS = ("test", "테스트", "copy", "결제", "빗썸")

# Default programme settings: programme, priority, keyword, display_name, target,
# capacity, stall_offset, notice_order. Used when no programmes table is given.
DEFAULT_PROGRAMMES = (
    ("ai", 1, "AI", "AI 부트캠프", 396, 120, 1, 1),
    ("product", 2, "프로덕트", "프로덕트 매니지먼트 부트캠프", 165, 50, 0, 2),
    ("growth", 3, "그로스", "그로스 마케팅 부트캠프", 264, 80, 0, 3),
    ("blockchain", 4, "블록체인", "블록체인 부트캠프", 149, 45, 1, 6),
    ("frontend", 5, "프론트엔드", "프론트엔드 부트캠프", 462, 140, 0, 4),
    ("backend", 6, "백엔드", "백엔드 부트캠프", 462, 140, 0, 5),
    ("devops", 7, "DevOps", "데브옵스 부트캠프", 165, 50, 0, 7),
)

# Closing notice sent after the cards and idle notices.
DEFAULT_CLOSING_TEXT = "이 보고서의 모집 목표는 정원의 약 3.3배로 잡은 지원 완료 인원입니다."


@dataclass(frozen=True)
class LightThresholds:
    """Traffic-light limits; see functions.lights."""

    target_red_divisor: float = 2.5
    fill_red_below: float = 50.0
    fill_green_from: float = 100.0
    conversion_red_below: float = 5.0
    conversion_yellow_to: float = 15.0


@dataclass(frozen=True)
class ReportConfig:
    """Everything the report treats as a setting rather than as data."""

    utc_offset_hours: int = 9
    cutoff_local_hour: int = 10
    idle_days: int = 7
    stall_rule: str = "as_written"
    test_name_words: tuple[str, ...] = TEST_NAME_WORDS
    funded_payment_type: str = "gov_funding"
    excluded_role: str = "admin"
    staff_email_suffix: str = "@staff.example"
    submitted_status: str = "submitted"
    cancelled_status: str = "cancelled"
    lights: LightThresholds = field(default_factory=LightThresholds)
    closing_text: str = DEFAULT_CLOSING_TEXT

    @property
    def cutoff_hour_utc(self) -> int:
        return self.cutoff_local_hour - self.utc_offset_hours
