"""DataFrame-to-DataFrame operators: sliding windows, ranking, alarms, graphs, sessions."""
