SELECT flight_id, year, month, dom, dow, sched_dep_time, sched_arr_time, airline, flight_no, tail_no, plane_model, seat_configuration, dep_delay, origin, dest, distance, taxi_time_in, taxi_time_out, cancelled, cancelled_code, false AS scheduled FROM flight_history
UNION ALL
SELECT flight_id, year, month, dom, dow, sched_dep_time, sched_arr_time, airline, flight_no, tail_no, plane_model, seat_configuration, dep_delay, origin, dest, distance, taxi_time_in, taxi_time_out, cancelled, cancelled_code, true AS scheduled FROM flight_schedule
