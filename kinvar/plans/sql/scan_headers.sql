SELECT source_file, sample, gt_pos, gq_pos, name_match, n_samples FROM header_samples
