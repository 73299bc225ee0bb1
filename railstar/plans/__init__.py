"""Table definitions, load jobs and the daily pipeline for the timetable warehouse."""
