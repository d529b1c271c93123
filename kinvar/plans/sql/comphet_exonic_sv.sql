SELECT * FROM comphet_exonic_sv
