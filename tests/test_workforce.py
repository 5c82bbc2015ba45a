import datetime as dt

from parkops.operators import workforce


def ts(h, m=0, day=1):
    return dt.datetime(2026, 6, day, h, m)


def test_punch_pairing_rules(spark):
    punches = spark.createDataFrame(
        [(1, ts(7), "out"), (1, ts(8), "in"), (1, ts(9), "in"), (1, ts(12, 30), "out"), (1, ts(13), "out"),
         (1, ts(14), "in"), (2, ts(8), "in"), (2, ts(8), "out"), (3, ts(9), "IN "), (3, ts(10), "lunch")],
        "EmployeeID long, PunchTime timestamp_ntz, Punch string")
    got = sorted((r.EmployeeID, r.ClockIn, r.ClockOut, r.HoursWorked)
                 for r in workforce.pair_clock_events(punches).collect())
    assert got == [(1, ts(8), ts(12, 30), 4.5), (1, ts(14), None, None), (2, ts(8), ts(8), 0.0), (3, ts(9), None, None)]


def test_workload_keeps_idle_staff(spark):
    staff = spark.createDataFrame([(1, "A", 1), (2, "B", 1)], "EmployeeID long, Name string, AreaID long")
    tasks = spark.createDataFrame([(1, "Pending", dt.date(2026, 1, 1)), (1, "completed ", None)],
                                  "EmployeeID long, Status string, DueDate date")
    got = {r.EmployeeID: (r.Total, r.Pending, r.Completed, r.Overdue)
           for r in workforce.employee_workload(staff, tasks, "2026-06-30").collect()}
    assert got == {1: (2, 1, 1, 1), 2: (0, 0, 0, 0)}


def test_logged_time_is_not_shown_again(spark):
    log = spark.createDataFrame([(1, "7", ts(8), ts(12), 4.0)], "EmployeeID long, LogID string, ClockIn timestamp_ntz, ClockOut timestamp_ntz, HoursWorked double")
    sessions = spark.createDataFrame([(1, ts(8), ts(12), 4.0), (1, ts(11), ts(13), 2.0), (1, ts(14), None, None)],
                                     "EmployeeID long, ClockIn timestamp_ntz, ClockOut timestamp_ntz, HoursWorked double")
    got = sorted((r.ClockIn, r.ClockOut, r.HoursWorked, r.Source) for r in workforce.timesheet(log, sessions).collect())
    assert got == [(ts(8), ts(12), 4.0, "stored"), (ts(12), ts(13), 1.0, "punches"), (ts(14), None, None, "punches")]


def test_managers_come_from_the_staff_table(spark):
    staff = spark.createDataFrame([(1, "Ann", None, 5), (2, "Ben", 1, 5), (3, "Cem", 2, 5), (4, "Dia", 9, None)], "EmployeeID long, Name string, ManagerID long, AreaID long")
    assert sorted(r.ManagerID for r in workforce.managers_of(staff).collect()) == [1, 2]
    assert [tuple(r) for r in workforce.area_managers(staff).collect()] == [(5, "Ann")]
