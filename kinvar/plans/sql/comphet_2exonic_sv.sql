SELECT * FROM comphet_2exonic_sv
