"""How well incompressible strings are told from ordinary names; all names and keys are made up for the test."""

import random
import re
import string
import time

from plantwatch.llm import secret_scan

NAMES = """
customer_orders_backup_2021 Springfield_Elementary_1989 authors/2019/annual_report_final_version
production-database-replica-2 user_profile_settings_v2 /usr/local/share/applications/version2
com/example/project/module1/service release-notes-2023-10-04 quarterly_sales_report_q3_2022 customer-support-team-7
training_data_split_01 README_installation_guide_v3 monthly-newsletter-2020 ExampleConfigurationManager2
test_connection_timeout_30s max_retry_attempts_5 summer_holiday_pictures_2018 house-number-42-main-street
images/products/2022/blue-shirt-large meeting-notes-2021-05-12 model_checkpoint_epoch_100 backup_server_london_02
UserAccountController2 first_name_last_name_1 chapter12/section4/exercise7 employee_handbook_2017_final
delivery-address-line-2 primary_key_column_1 public_library_branch_9 football_championship_2014
data/warehouse/orders/part-0001 invoice_number_20210315 default_password_policy_v2 reset_password_template_3
order_history_page_12 spring_collection_2019 northern_region_store_45 version_2_release_candidate_1
weather_station_reading_88 conference_room_booking_7 project_phoenix_phase_2 annual_general_meeting_2016
feature_flag_rollout_50 german_translation_file_2 vegetable-soup-recipe-4 railway_timetable_winter_2020
hospital_ward_number_11 student_registration_form_2b historical_archive_1945 garden_furniture_catalogue_8
""".split()
BEFORE = ["The private part of the garden is listed under ", "the key ingredient, see ", "Authors and their signature works: ",
          "El secreto de la casa está en la página de la authorización ", "token "]


def _found(text):
    known = secret_scan.known_shapes(text)
    return secret_scan.novel_strings(text, known, secret_scan.Novelty(secret_scan.code_dictionary()))


def test_ordinary_names_are_left_alone_and_random_keys_are_found():
    rng = random.Random(1)
    letters = string.ascii_letters + string.digits
    keys = ["".join(rng.choice(letters) for _ in range(rng.choice([20, 24, 32, 40, 64]))) for _ in range(60)]
    prose = " ".join(rng.choice(["water", "der", "Haus", "la", "ciudad", "of", "evening", "mountain", "and"]) for _ in range(60))
    texts = lambda strings: [f"{prose} {before}{s} {prose}" for s in strings for before in BEFORE]
    wrong = [text for text in texts(NAMES) if _found(text)]
    caught = [text for text in texts(keys) if _found(text)]
    assert len(NAMES) >= 50 and len(wrong) <= 0.02 * len(NAMES) * len(BEFORE)
    assert len(caught) >= 0.95 * len(keys) * len(BEFORE)


def test_known_spans_match_a_plain_reading_of_their_rules():
    rng = random.Random(3)
    parts = ["password", "Api_Key", "token", " ", "=", ":", "'", '"', "AKIA", "ABCDEFGH12345678", "deadbeef01", "\n", "xyz-1.2/3", "é", "secret", "0"]
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(40)))
        expected = [("assign", *m.span()) for m in re.finditer(
            r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""
            r"""[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert secret_scan.known_shapes(text) == expected


def test_long_texts_with_many_secrets_take_little_time():
    text = "token = abcdef123 key " * 40_000
    start = time.monotonic()
    assert _found(text) == []
    assert time.monotonic() - start < 20
