"""Readers for the post feed, landed payload lines and raw access-log lines, as tables or streams."""
