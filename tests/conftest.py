from conftest_shared import spark  # the session fixture, shared with the entry-point tests
