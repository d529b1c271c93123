SELECT * FROM comphet_exonic_sv_coding
